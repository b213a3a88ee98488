"""Contiguous, unshuffled cross-validation folds, ordered by a unique integer key.

With n rows and k folds, each fold gets ``n // k`` rows and the last also gets the remainder.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyfit.operators.ranking import keys_at_positions, number_rows
from tallyfit.operators.usable import RowCounts, row_count_aggregates

N_FOLDS = 5


def _fold_size(n_rows: int, n_folds: int) -> int:
    if not 2 <= n_folds <= n_rows:
        raise ValueError(f"cannot split {n_rows} usable rows into {n_folds} folds")
    return n_rows // n_folds


def with_position_and_fold(
    df: DataFrame, key: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add zero-based ``position`` and ``fold`` columns. Requires a global sort."""
    numbered = number_rows(df, [key], "position")
    fold = expr(
        f"least(position div {_fold_size(numbered.n_rows, n_folds)}, {n_folds - 1})"
    )
    return numbered.rows.withColumn("fold", fold.cast("int"))


class FoldSplit(NamedTuple):
    """The valid rows with a ``fold`` column, and the used and rejected row counts."""

    rows: DataFrame
    tally: RowCounts


def split_into_folds(
    df: DataFrame, key: str, is_valid: Column, n_folds: int = N_FOLDS
) -> FoldSplit:
    """Assign each valid row a ``fold``, using the fold boundary keys to avoid a sort."""
    valid_key = when(is_valid, col(key))
    *counts, min_key, max_key = (
        df.select(valid_key.alias(key))
        .agg(*row_count_aggregates(col(key).isNotNull()), F.min(key), F.max(key))
        .first()
    )
    row_counts = RowCounts(*counts).report("cross-validation")
    size = _fold_size(row_counts.n_used, n_folds)
    df = df.filter(is_valid)
    boundaries = keys_at_positions(
        df, key, range(size, size * n_folds, size), min_key, max_key
    )
    fold = sum((col(key) >= boundary).cast("int") for boundary in boundaries)
    return FoldSplit(df.withColumn("fold", fold), row_counts)
