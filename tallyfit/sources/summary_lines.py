"""Parser for archived chunk summaries: text lines with a count, a mean and a sample variance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all, when

from tallyfit.functions.parsing import parse_decimal

_THREE_FIELDS_PATTERN = r"\A[ \t]*+\S++[ \t]++\S++[ \t]++\S++[ \t]*+\z"


def parse_summary_lines(chunks: DataFrame, line_col: str = "summary_line") -> DataFrame:
    """Replace ``line_col`` with the mergeable summary ``(n, mean, m2)`` parsed from it.

    A valid line has three decimal numbers delimited by spaces or tabs: an integer count of at least
    one, a mean and a non-negative variance. Invalid lines produce an empty summary with ``n`` 0.
    """
    line = col(line_col)
    fields = when(
        line.rlike(_THREE_FIELDS_PATTERN), regexp_extract_all(line, lit(r"\S+"), 0)
    )
    count = col("n")
    mean = col("mean")
    variance = col("variance")
    int_count = count.try_cast("bigint")
    is_valid = (count >= 1) & (count == int_count) & mean.isNotNull() & (variance >= 0)
    return (
        chunks.withColumn(line_col, fields)
        .withColumns(
            {
                name: parse_decimal(line[i])
                for i, name in enumerate(("n", "mean", "variance"))
            }
        )
        .withColumns(
            {
                "n": when(is_valid, int_count).otherwise(0),
                "mean": when(is_valid, mean),
                "m2": when(is_valid, (count - 1) * variance).otherwise(0.0),
            }
        )
        .drop(line_col, "variance")
    )
