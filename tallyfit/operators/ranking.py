"""Top-k queries, global row numbers and order statistics without a single-partition bottleneck."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tallyfit.functions.vectors import array_literal
from tallyfit.sources.storage import checkpointed

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33
_HISTOGRAM_BITS = 16


def top_k(df: DataFrame, order: Order, k: int, rank_col: str = "rank") -> DataFrame:
    """Return the first ``k`` rows in ``order``, ranked from 1. Each task emits only its top k."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    For k up to 1000 Spark applies the limit before the shuffle as well (``WindowGroupLimit``),
    so even the largest group shuffles only k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


class NumberedRows(NamedTuple):
    """Globally numbered rows, their count, and the total of every accumulated column."""

    rows: DataFrame
    n_rows: int
    totals: dict[str, int]


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 0,
    accumulated: Sequence[str] = (),
) -> NumberedRows:
    """Number all rows in ``order``, and turn ``accumulated`` integer columns into running totals.

    Rows are range-partitioned, numbered within each partition and offset by the totals of the
    preceding partitions. Range boundaries are sampled, so the sorted rows are checkpointed to
    ensure that offsets and row numbers use the same partitions even if executors are lost.
    """
    row_id = col("_slot")
    partition_id = col("_part")
    sorted_df = checkpointed(
        df.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_part", shiftright(row_id, _INDEX_BITS).cast("int")
    )
    stats = (
        sorted_df.groupBy(partition_id)
        .agg(count("*"), *map(F.sum, accumulated))
        .collect()
    )

    subtotals = np.zeros(
        (1 + max((row[0] for row in stats), default=0), 1 + len(accumulated)), int
    )
    for index, *values in stats:
        subtotals[index] = values
    row_offsets, *sum_offsets = [
        [0, *accumulate(column)] for column in subtotals.T.tolist()
    ]

    def get_offset(offsets: list[int]) -> Column:
        return array_literal(offsets, "bigint")[partition_id]

    window = (
        Window.partitionBy(partition_id)
        .orderBy(row_id)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        output_col: get_offset(row_offsets)
        + row_id.bitwiseAND(2**_INDEX_BITS - 1)
        + start
    }
    totals = {}
    for column, offsets in zip(accumulated, sum_offsets):
        columns[column] = get_offset(offsets) + F.sum(column).over(window)
        totals[column] = offsets[-1]
    if accumulated:
        sorted_df = sorted_df.repartitionById(len(subtotals), partition_id)
    return NumberedRows(
        sorted_df.withColumns(columns).drop("_slot", "_part"), row_offsets[-1], totals
    )


def keys_at_positions(
    df: DataFrame, key: str, positions: Iterable[int], min_key: int, max_key: int
) -> list[int]:
    """Return the exact values of an integer key at the given zero-based positions in sort order.

    Uses radix selection. Each pass builds a 65,536-bin histogram of each candidate range and
    keeps the bin containing each position, so 64-bit keys need at most four passes and input rows
    are never shuffled. All keys must lie between ``min_key`` and ``max_key``.
    """
    searches = [(min_key, max_key, position) for position in positions]
    shift = (max_key - min_key).bit_length()
    while shift and searches:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        is_candidate = lit(False)
        for low, high in {search[:2] for search in searches}:
            is_candidate |= col(key).between(low, high)
        histogram = (
            df.filter(is_candidate)
            .groupBy(shiftright(col(key).cast("bigint"), shift).alias("bin"))
            .count()
            .toArrow()
            .sort_by("bin")
        )
        bins, counts = histogram["bin"].to_numpy(), histogram["count"].to_numpy()
        searches = [_find_bin(bins, counts, shift, *search) for search in searches]
    return [low for low, _, _ in searches]


def _find_bin(
    bins: np.ndarray, counts: np.ndarray, shift: int, low: int, high: int, position: int
) -> tuple[int, int, int]:
    """Locate ``position`` in ``low..high``; return its bin's bounds and its offset in that bin."""
    in_range = (bins >= low >> shift) & (bins <= high >> shift)
    offsets = np.cumsum(counts[in_range]) - counts[in_range]
    index = np.searchsorted(offsets, position, side="right") - 1
    lower_bound = int(bins[in_range][index]) << shift
    return lower_bound, lower_bound + (1 << shift) - 1, position - int(offsets[index])
