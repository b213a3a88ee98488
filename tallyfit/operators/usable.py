"""Row validation and rejected-row reporting, so invalid rows are never dropped silently."""

import logging
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from tallyfit.functions.sql_text import quoted

logger = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Counts of the rows used and rejected by a computation."""

    n_used: int
    n_rejected: int

    def report(self, operation: str) -> Self:
        """Log a warning if any rows were rejected."""
        if self.n_rejected:
            logger.warning(
                "%s: left out %d unusable rows of %d",
                operation,
                self.n_rejected,
                sum(self),
            )
        return self


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all the numeric columns are non-null and finite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    checks = " AND ".join(
        f"abs(double({quoted(name)})) < double('inf')" for name in columns
    )
    return expr(f"coalesce({checks}, false)")


def row_count_aggregates(is_valid: Column) -> list[Column]:
    """Return aggregates for the two fields of :class:`RowCounts`."""
    n_used = count_if(is_valid)
    return [n_used.alias("n_used"), (count("*") - n_used).alias("n_rejected")]


def assemble_features(
    df: DataFrame, kept: Sequence[str] = (), intercept: bool = True
) -> DataFrame:
    """Assemble numeric columns into a ``features`` array, using the last column as ``label``.

    Columns in ``kept`` pass through and are not used as features. With ``intercept``, a constant 1
    is appended to each vector. Rows with a null or non-finite value are dropped and their count
    is logged.
    """
    *features, label = [name for name in df.columns if name not in kept]
    is_valid = all_finite([*features, label])
    RowCounts(*df.agg(*row_count_aggregates(is_valid)).first()).report(
        "assembling vectors"
    )
    vector = array(*features, *([lit(1.0)] if intercept else [])).cast("array<double>")
    return df.filter(is_valid).select(
        *kept, vector.alias("features"), col(label).cast("double").alias("label")
    )
