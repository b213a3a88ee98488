"""Text file readers that add each row's position in its file without shuffling the text."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.session import bind_to_session, clone_session

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with the :func:`read_numbered` columns. Large files are read in splits."""
    lines = read_numbered(spark, lambda reader: reader.text(path))
    return lines.withColumnRenamed("value", "line")


def read_numbered(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn`` and add ``file``, ``modified_at`` and ``position`` columns.

    ``position`` starts at 0 in each file and increases in row order, but is not consecutive. An
    initial scan finds the first row ID of each split. Rows are then numbered from their split's
    starting byte offset, so positions never overlap with those of the next split.
    """
    # Both scans must use identical splits, even if executors are added or removed in between.
    n_splits = (
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    reader = clone_session(spark, {_MIN_PARTITIONS_SETTING: str(n_splits)}).read
    scan = read_fn(reader.option("recursiveFileLookup", True)).select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_number"),
    )
    df = bind_to_session(scan, spark)
    split_starts = prepare_lookup_table(
        df.groupBy("file", "_split").agg(F.min("_number").alias("_first"))
    )
    position = expr("_split + int(_split > 0) + _number - _first")
    numbered = df.join(split_starts, ["file", "_split"]).withColumn(
        "position", position
    )
    return numbered.drop("_split", "_number", "_first")
