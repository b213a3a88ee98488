"""Partitioning and bucketing helpers for running NumPy code on DataFrame shards."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number
from pyspark.sql.types import StructType

from tallyfit.functions.vectors import array_literal
from tallyfit.sources.storage import BucketedTable

BUCKET_KEY = "home"

# Candidate bucket keys per shard; enough for round-robin assignment to cover every bucket.
_CANDIDATES = 32


def count_tasks(spark: SparkSession, n_shards: int) -> int:
    """Return the number of tasks to use for ``n_shards`` shards."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(n_shards, max(n_partitions, 4 * spark.sparkContext.defaultParallelism))


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition so that rows with the same integer ``shard`` are co-located.

    Shard IDs must be consecutive. They are assigned to partitions round-robin, because hashing
    would give some partitions several shards and leave others empty.
    """
    return df.repartitionById(count_tasks(df.sparkSession, n_shards), "shard")


class ShardBucketing:
    """Stores shards in one bucket per task, so that later steps read them without a shuffle.

    Spark assigns buckets by hash, so each shard gets a unique ``BUCKET_KEY`` value, chosen to
    distribute shards across buckets round-robin, as ``repartition_by_shard`` does for partitions.
    """

    def __init__(self, spark: SparkSession, n_shards: int, n_tasks: int):
        bucket = pmod(F.hash("id"), lit(n_tasks))
        rank_in_bucket = row_number().over(Window.partitionBy(bucket).orderBy("id"))
        candidates_df = spark.range(_CANDIDATES * n_shards).withColumn(
            "turn", rank_in_bucket
        )
        self._homes = [
            row.id for row in candidates_df.orderBy("turn", bucket).take(n_shards)
        ]
        self._n_tasks = n_tasks

    def addressed(self, df: DataFrame, shard: Column) -> DataFrame:
        """Add the ``BUCKET_KEY`` column for each row's ``shard``."""
        return df.withColumn(BUCKET_KEY, array_literal(self._homes, "bigint")[shard])

    def store(
        self, df: DataFrame, shard: Column, section_by: str | None = None
    ) -> BucketedTable:
        """Write rows bucketed by ``shard``, which should be the shard whose task produced them."""
        return BucketedTable(
            self.addressed(df, shard), BUCKET_KEY, self._n_tasks, section_by
        )


def per_shard(
    func: Callable[[pa.Table, pa.Table], pa.Table],
    left_df: DataFrame,
    right_df: DataFrame,
    n_shards: int,
    schema: StructType | str,
    bucketing: ShardBucketing | None = None,
) -> DataFrame:
    """Cogroup both inputs by shard and apply ``func``. Each shard must fit in memory.

    If given the ``bucketing`` used to store ``left_df``, only ``right_df`` is shuffled, and both
    sides include the ``BUCKET_KEY`` column.
    """
    # Assign new column IDs to avoid an ambiguous self-join when both sides share a source.
    right_df = right_df.toDF(*right_df.columns)
    if bucketing:
        grouped = [
            df.groupBy(BUCKET_KEY)
            for df in (left_df, bucketing.addressed(right_df, col("shard")))
        ]
    else:
        grouped = [
            repartition_by_shard(df, n_shards).groupBy("shard")
            for df in (left_df, right_df)
        ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda left, right: func(left, right), schema)
    )
