"""Read all-numeric CSV files with one header line, and read and write prediction files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    format_string,
    from_csv,
    inline,
)

from tallyfit.functions.sql_text import quoted
from tallyfit.operators.ranking import number_rows
from tallyfit.operators.usable import all_finite
from tallyfit.sources import storage
from tallyfit.sources.text_lines import read_lines

_PREDICTION_SCHEMA = "row_id bigint, prediction double"


def count_fields(spark: SparkSession, path: str) -> int:
    """Return the number of fields in the header of one of the files at ``path``."""
    header = spark.read.text(path).first()
    if header is None:
        raise ValueError(f"{path} holds no header line")
    return header[0].count(",") + 1


def read_numeric_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    strict: bool = False,
    by_line: bool = False,
) -> DataFrame:
    """Read a 64-bit ``row_id`` followed by ``columns``, matching fields by position.

    The first line of each file is always skipped. A line is ``accepted`` if it has exactly these
    fields and all are finite numbers; otherwise its values are null. With ``strict``, an invalid
    line fails the job with an error that includes its ``row_id``. With ``by_line``, the files have
    no ID column, and all data lines, including blank ones, are numbered from 1 in file order.
    """
    value_schema = ", ".join(
        [*(f"{quoted(name)} double" for name in columns), "_surplus string"]
    )
    if by_line:
        data_lines = read_lines(spark, path).filter(col("position") > 0)
        numbered = number_rows(data_lines, ["file", "position"], "row_id", start=1).rows
        lines = numbered.select("row_id", inline(array(from_csv("line", value_schema))))
    else:
        lines = spark.read.csv(
            path, schema=f"row_id bigint, {value_schema}", header=True
        )
    is_valid = (
        col("row_id").isNotNull() & all_finite(columns) & col("_surplus").isNull()
    )
    if strict:
        # Assert in a filter so that column pruning cannot remove the check.
        error_message = format_string(
            "row %s has a missing, surplus or non-finite value", "row_id"
        )
        lines = lines.filter(assert_true(is_valid, error_message).isNull())
    return lines.withColumn("accepted", is_valid).selectExpr(
        "row_id",
        "accepted",
        *[f"if(accepted, {x}, NULL) AS {x}" for x in map(quoted, columns)],
    )


def write_predictions(predictions: DataFrame, path: str, by_line: bool = False) -> None:
    """Write ``row_id,prediction`` lines without a header, sorted by ``row_id``.

    With ``by_line``, each line contains only the prediction, or is blank if it is null. Part files
    are written in parallel, and reading them in filename order preserves the sort. Fails if
    ``path`` already exists.
    """
    sorted_df = predictions.select("row_id", "prediction").orderBy("row_id")
    if by_line:
        sorted_df.selectExpr("coalesce(string(prediction), '')").write.text(path)
    else:
        sorted_df.write.csv(path)


def read_predictions(
    spark: SparkSession, path: str, by_line: bool = False
) -> DataFrame:
    """Read :func:`write_predictions` output from ``path``, or its latest successful run if any."""
    successful_runs = (
        run
        for run in _list_runs(spark, path)[::-1]
        if storage.exists(spark, f"{run}/_SUCCESS")
    )
    path = next(successful_runs, path)
    if not by_line:
        return spark.read.csv(path, schema=_PREDICTION_SCHEMA, mode="FAILFAST")
    lines = number_rows(
        read_lines(spark, path), ["file", "position"], "row_id", start=1
    ).rows
    return lines.selectExpr(
        "row_id AS line_number", "double(nullif(line, '')) AS prediction"
    )


def resolve_output_path(spark: SparkSession, path: str, replace: bool) -> str:
    """Return the output directory for the next write of predictions to ``path``.

    Without ``replace``, this is ``path``, which must not exist. With it, ``path`` contains numbered
    run directories and readers use the latest successful one. A rerun therefore replaces the
    predictions atomically, and a failed run leaves them unchanged. Earlier runs are retained until
    deleted manually.
    """
    runs = _list_runs(spark, path)
    if (
        len(storage.list_names(spark, path)) > len(runs)
        if replace
        else storage.exists(spark, path)
    ):
        raise FileExistsError(
            f"{path} already exists; only a folder of runs can be replaced"
        )
    run_number = int(runs[-1].rpartition("-")[2]) + 1 if runs else 1
    return f"{path}/run-{run_number:06d}" if replace else path


def _list_runs(spark: SparkSession, path: str) -> list[str]:
    names = storage.list_names(spark, path)
    return [f"{path}/{name}" for name in names if re.fullmatch(r"run-\d{6}", name)]
