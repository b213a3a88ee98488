"""Element frequency counts for array columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    size,
    when,
)


def count_elements(
    df: DataFrame, array_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count total occurrences (``n_uses``) and containing rows (``n_rows``) per ``element``.

    If ``weight_col`` is given, it weights each row's occurrences; the row itself still counts once.

    Each array is exploded as its distinct elements followed by all of its elements. This gives both
    counts in one aggregation, whereas a distinct count would shuffle one row per occurrence.
    """
    occurrences = (
        df.withColumn("unique", array_distinct(array_col))
        .withColumn("n_unique", size("unique"))
        .withColumn("copies", col(weight_col) if weight_col else lit(1))
        .select(
            "copies",
            "n_unique",
            posexplode(concat("unique", array_col)).alias("at", "element"),
        )
    )
    in_distinct_prefix = col("at") < col("n_unique")
    return occurrences.groupBy("element").agg(
        F.sum(when(~in_distinct_prefix, col("copies"))).alias("n_uses"),
        count_if(in_distinct_prefix).alias("n_rows"),
    )
