"""DataFrame helpers for reading, filtering, deduplicating and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyfit.session import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, drop rows with a null id, and repartition for parallelism."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return repartition_for_parallelism(texts.filter(col("doc_id").isNotNull()))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row for each ``doc_id``, ordered by ``order_by``.

    Spark prunes duplicates before the shuffle, so a heavily repeated id does not cause skew.
    """
    rank_col = unused_column_name(docs, "rank")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    return (
        docs.withColumn(rank_col, row_number).filter(col(rank_col) == 1).drop(rank_col)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the smallest key hashes.

    Pre-filtering on the hash keeps the input to the final single task from growing with the table.
    """
    uniform_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return (
        df.filter(uniform_hash <= fraction)
        .orderBy(uniform_hash, *df.columns)
        .limit(max_rows)
    )
