"""Tests for bucketing shards by task so that downstream steps avoid shuffling them."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyfit.operators.shards import ShardBucketing, per_shard
from tests.support import assert_rows_equal, physical_plan


@pytest.mark.parametrize("n_tasks", [1, 4, 12])
def test_bucketed_shards_cogroup_without_reshuffle_or_skew(spark, n_tasks):
    def count_rows(left, right):
        shard = (left if len(left) else right)["shard"][0].as_py()
        return pa.table(
            {"shard": [shard], "n_left": [len(left)], "n_right": [len(right)]}
        )

    bucketing = ShardBucketing(spark, 12, n_tasks)
    catalog = spark.sql("SHOW TABLES").collect()
    left = bucketing.store(
        spark.range(20).selectExpr("int(id % 10) AS shard"), col("shard")
    ).rows
    assert spark.sql("SHOW TABLES").collect() == catalog

    right = spark.range(2, 12).selectExpr("int(id) AS shard")
    result = per_shard(
        count_rows,
        left,
        right,
        12,
        "shard bigint, n_left bigint, n_right bigint",
        bucketing,
    )
    assert physical_plan(result).count("Exchange") == 1
    assert_rows_equal(
        result, [(shard, 2 * (shard < 10), int(shard >= 2)) for shard in range(12)]
    )
    shards_per_task = Counter(
        row[0] for row in result.select(spark_partition_id()).collect()
    )
    assert shards_per_task == dict.fromkeys(range(n_tasks), 12 // n_tasks)
