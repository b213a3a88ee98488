"""Approximate aggregates with bounded memory, computed over all rows rather than a sample."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    nullif,
    spark_partition_id,
    when,
)

from tallyfit.sources.tables import create_small_dataframe

# With this many counters, an estimate undercounts by less than 0.02% of all occurrences.
_TRACKED_ITEMS = 10_000

# 2^14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_REGISTER_BITS = 14

# A group's per-task quantile sketches merge into at most this many before the final merge.
_MERGE_GROUPS = 1024
# The minimum and maximum size that Spark allows for a KLL sketch.
_KLL_SIZES = (8, 65_535)


def frequent_items(df: DataFrame, item_col: str, k: int) -> DataFrame:
    """Estimate the ``k`` most frequent non-null strings.

    Returns ``rank``, the item, ``estimate`` and ``total``. Each task keeps a fixed number of
    counters, which are then repartitioned by item and sketched again. Counters are never left
    empty, so even a uniform distribution yields a full top-k list.
    """
    sketch = partial(_misra_gries_sketch, size=max(_TRACKED_ITEMS, k))
    schema = "item string, count bigint"
    items_df = df.select(
        col(item_col).alias("item"), lit(1).cast("bigint").alias("count")
    ).dropna()
    counters_df = items_df.mapInArrow(partial(sketch, totals=True), schema)
    merged_df = counters_df.repartition("item").mapInArrow(
        partial(sketch, totals=False), schema
    )
    top_rows = merged_df.orderBy(col("item").isNotNull(), desc("count"), "item").take(
        k + 1
    )
    ranked_rows = [
        (rank, *row, top_rows[0]["count"]) for rank, row in enumerate(top_rows[1:], 1)
    ]
    output_schema = "rank int, item string, estimate bigint, total bigint"
    return create_small_dataframe(
        df.sparkSession, ranked_rows, output_schema
    ).withColumnRenamed("item", item_col)


def _misra_gries_sketch(
    batches: Iterator[pa.RecordBatch], size: int, totals: bool
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary. With ``totals``, also emit the exact total under a null item.

    When there are more than ``size`` items, every ``credit`` is decremented by the largest evicted
    credit. An item's ``count`` covers only the occurrences seen while it was tracked.
    """
    state, total = [], 0
    for batch in batches:
        total += pc.sum(batch["count"], min_count=0).as_py()
        updates = pa.table(
            {"item": batch["item"], "count": batch["count"], "credit": batch["count"]}
        )
        groups = pa.concat_tables([*state, updates]).group_by("item", use_threads=False)
        sums = groups.aggregate([("count", "sum"), ("credit", "sum")])
        credits = sums["credit_sum"].to_numpy()
        order = np.argsort(-credits, kind="stable")
        top_indices = order[:size]
        decrement = credits[order[size : size + 1]].sum()
        columns = (
            sums["item"].take(top_indices),
            sums["count_sum"].take(top_indices),
            credits[top_indices] - decrement,
        )
        state = [pa.table(columns, schema=updates.schema)]
    for counters in state:
        yield from counters.drop_columns("credit").to_batches()
    if totals:
        yield pa.record_batch({"item": pa.nulls(1, pa.string()), "count": [total]})


def estimate_distinct_count(value: Column) -> Column:
    """Return a HyperLogLog aggregate estimating the number of distinct non-null, non-empty strings.

    Unlike ``approx_count_distinct``, the sketch stays compact for small groups, which matters when
    there are many of them.
    """
    return hll_sketch_estimate(hll_sketch_agg(nullif(value, lit("")), _REGISTER_BITS))


def quantile_lists(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Compute a count ``n_<name>`` and quantile list ``<name>`` per group and name in ``values``.

    Nulls and NaNs are skipped, and the list is null if no values remain. Each quantile is an input
    value whose rank error is at most n / accuracy with 99% confidence, for an accuracy of up to
    16,000. KLL sketches are merged in two stages, so no reducer receives one from every task of a
    large scan.
    """
    size = int(np.clip(4 * accuracy, *_KLL_SIZES))
    partial_aggs = []
    final_aggs = []
    quantile_cols = {}
    for name, value in values.items():
        numeric_value = nanvl(value.cast("double"), lit(None))
        count_col = f"n_{name}"
        partial_aggs += [
            count(numeric_value).alias(count_col),
            kll_sketch_agg_double(numeric_value, size).alias(name),
        ]
        final_aggs += [
            coalesce(F.sum(count_col), lit(0)).alias(count_col),
            kll_merge_agg_double(name, size).alias(name),
        ]
        quantiles = kll_sketch_get_quantile_double(
            name, lit(np.asarray(probabilities, float))
        )
        quantile_cols[name] = when(col(count_col) > 0, quantiles)
    salt = (spark_partition_id() % _MERGE_GROUPS).alias("_merger")
    partial_df = df.groupBy(*group_cols, salt).agg(*partial_aggs)
    return partial_df.groupBy(*group_cols).agg(*final_aggs).withColumns(quantile_cols)


def quantile_estimates(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Return the count ``n`` and an ``estimate`` per group and ``percent``; see ``quantile_lists``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = quantile_lists(
        df, {"estimate": col(value_col)}, group_cols, probabilities, accuracy
    )
    columns = {
        "percent": lit(list(percentiles)),
        "estimate": coalesce("estimate", array()),
    }
    return quantiles_df.withColumns(columns).select(
        *group_cols, col("n_estimate").alias("n"), inline(arrays_zip(*columns))
    )
