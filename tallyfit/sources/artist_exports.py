"""Read and validate artist exports: comma-delimited text with one header line.

Quotes are treated as literal characters unless quote handling is enabled, so a quoted comma
shifts the remaining fields. Functions with a ``lines`` argument take ``(file_id, line_id,
exported_at, line)`` rows, where ``line_id`` orders the lines within a file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    size,
    split,
    transform,
    when,
)

from tallyfit.functions.csv_fields import is_well_quoted, split_raw_fields, unquote
from tallyfit.functions.parsing import prevent_inlining, parse_as
from tallyfit.operators.joins import join_group_values
from tallyfit.sources.tables import SCHEMAS
from tallyfit.sources.text_lines import read_lines

COLUMN_TYPES = dict(column.split() for column in SCHEMAS["artists"].split(","))

# Field values that represent null in the export format.
NULL_MARKERS = ("", "\\N")

LINE_CLASSES = ("blank", "header", "short", "shifted", "no_id", "bad_value", "clean")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the file path as ``file_id`` and its modification time as ``exported_at``."""
    return read_lines(spark, path).select(
        col("position").alias("line_id"),
        col("file").alias("file_id"),
        col("modified_at").alias("exported_at"),
        "line",
    )


def read_artists(spark: SparkSession, path: str, quote: bool = False) -> DataFrame:
    """Parse each non-empty line into a typed row, skipping the first line of each file.

    Extra fields are dropped, and missing or unparseable ones are null. With ``quote``, a field that
    starts with a double quote extends to its closing quote, and malformed lines are dropped (see
    :func:`find_malformed_lines`). Spark's CSV reader is unsuitable because it treats the first
    non-blank line as the header and drops lines that contain only spaces.
    """
    lines = _read_data_lines(spark, path)
    line = col("line")
    if not quote:
        return _split_fields(lines).select(*_typed_columns())
    fields = prevent_inlining(transform(split_raw_fields(line), unquote))
    return (
        lines.filter(is_well_quoted(line))
        .withColumn("fields", fields)
        .select(*_typed_columns())
    )


def find_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return lines with a quoted field that is unterminated or followed by anything but a comma."""
    return _read_data_lines(spark, path).filter(~is_well_quoted(col("line")))


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_export_lines(spark, path).filter(
        (col("line_id") > 0) & (col("line") != "")
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", prevent_inlining(split("line", ",")))


def _nullable_field(index: int) -> Column:
    field = get("fields", index)
    return when(~field.isin(*NULL_MARKERS), field)


def _typed_columns() -> list[Column]:
    return [
        parse_as(_nullable_field(index), data_type).alias(name)
        for index, (name, data_type) in enumerate(COLUMN_TYPES.items())
    ]


def _rejection_reason() -> Column:
    """Return the reason a line is rejected as an artist update, or null if it is valid."""
    return (
        when(~array_size("fields").eqNullSafe(len(COLUMN_TYPES)), "field_count")
        .when(_nullable_field(0).isNull(), "no_id")
        .when(_nullable_field(0) == "mbid", "header")
    )


def accepted_updates(lines: DataFrame) -> DataFrame:
    """Parse lines with exactly ten fields and an ID, keeping ``exported_at`` and ``line_id``."""
    accepted = _split_fields(lines).filter(_rejection_reason().isNull())
    return accepted.select(*_typed_columns(), "exported_at", "line_id")


def rejected_updates(lines: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with an added ``reason`` column."""
    classified = (
        _split_fields(lines).withColumn("reason", _rejection_reason()).drop("fields")
    )
    return classified.filter(col("reason").isNotNull())


def audit_export_lines(lines: DataFrame) -> DataFrame:
    """Classify the lines after each header and return per-file counts by class.

    Each line is assigned the first matching class in :data:`LINE_CLASSES`: empty, repeated header,
    too few fields, too many fields, missing ID, unparseable count or flag, or clean.
    """
    headers = lines.groupBy("file_id").agg(
        F.min("line_id").alias("header_id"),
        min_by("line", "line_id").alias("header"),
        count("*").alias("size"),
    )
    has_bad_value = lit(False)
    for index, data_type in enumerate(COLUMN_TYPES.values()):
        if data_type != "string":
            has_bad_value |= (
                _nullable_field(index).isNotNull()
                & parse_as(_nullable_field(index), data_type).isNull()
            )
    line_class = (
        when(col("line_id") == col("header_id"), None)
        .when(col("line").isNull() | (col("line") == ""), "blank")
        .when(col("line") == col("header"), "header")
        .when(size("fields") < len(COLUMN_TYPES), "short")
        .when(size("fields") > len(COLUMN_TYPES), "shifted")
        .when(_nullable_field(0).isNull(), "no_id")
        .when(has_bad_value, "bad_value")
        .otherwise("clean")
    )
    return (
        _split_fields(join_group_values(lines, headers, "file_id", size="size"))
        .select("file_id", line_class.alias("class"))
        .groupBy("file_id")
        .agg(
            count("class").alias("n_lines"),
            *[
                count_if(col("class") == name).alias(f"n_{name}")
                for name in LINE_CLASSES
            ],
        )
    )
