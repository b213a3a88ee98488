"""Least squares via the normal equations, with no intercept or regularization.

Spark aggregates the rows into a Gram matrix, so only a small linear system has to be solved.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, isnan, when

from tallyfit.functions.matrices import to_dense_matrix, matrix_to_list_array
from tallyfit.functions.sql_text import double, quoted, dot_product_sql
from tallyfit.operators import folds, gram
from tallyfit.operators.joins import join_group_values
from tallyfit.operators.usable import RowCounts, all_finite
from tallyfit.sources.storage import checkpointed
from tallyfit.sources.tables import create_small_dataframe

# Features scaled to unit norm are treated as linearly dependent if their Gram matrix's ratio of
# smallest to largest eigenvalue is at most this: 1000 machine epsilons, regardless of row count.
RANK_TOLERANCE = 1000 * np.finfo(float).eps


class UndeterminedFitError(ValueError):
    """Raised when the least squares problem has no unique solution."""


class LinearFit(NamedTuple):
    """A fitted linear model: one weight per feature, and the used and rejected row counts."""

    features: Sequence[str]
    weights: Sequence[float]
    tally: RowCounts

    def prediction(self) -> Column:
        """Return the dot product of features and weights; null for null or non-finite features."""
        product = _weighted_sum(self.features, map(double, self.weights))
        return when(all_finite(self.features), product)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with ``weight``, ``n_used`` and ``n_rejected``."""
        rows = [(*term, *self.tally) for term in zip(self.features, self.weights)]
        schema = "feature string, weight double, n_used bigint, n_rejected bigint"
        return create_small_dataframe(spark, rows, schema)


class FoldError(NamedTuple):
    """The mean absolute error on a held-out fold, for the model trained on the other folds."""

    fold: int
    n_train: int
    n_valid: int
    mae: float


class CrossValidation(NamedTuple):
    """Per-fold validation errors, plus the model fitted on all rows and its training error."""

    folds: list[FoldError]
    fit: LinearFit
    train_mae: float


def _weighted_sum(features: Sequence[str], weights: Iterable[str]) -> Column:
    return expr(dot_product_sql(map(quoted, features), weights))


def mean_absolute_error(prediction: Column, label: Column) -> Column:
    """Return an MAE aggregate over the rows where both prediction and label are non-null."""
    return avg(F.abs(prediction - label))


def solve(sums: np.ndarray) -> np.ndarray:
    """Solve for the weights of each row of ``sums``, a packed Gram matrix with the label last.

    All weights of a system are NaN if its features are linearly dependent. Features are scaled
    to unit norm first, so the rank check does not depend on their units.
    """
    matrices = gram.to_matrix(
        np.where(np.isfinite(sums).all(axis=1, keepdims=True), sums, 0.0)
    )
    norms = np.sqrt(np.diagonal(matrices, axis1=1, axis2=2)[:, :-1])
    norms = np.where(norms > 0, norms, 1.0)
    xtx = matrices[:, :-1, :-1] / norms[:, :, None] / norms[:, None, :]
    xty = matrices[:, :-1, -1] / norms

    eigenvalues = np.linalg.eigvalsh(xtx)
    is_full_rank = eigenvalues[:, 0] > RANK_TOLERANCE * eigenvalues[:, -1]
    weights = np.full_like(xty, np.nan)
    weights[is_full_rank] = np.linalg.solve(
        xtx[is_full_rank], xty[is_full_rank, :, None]
    )[:, :, 0]
    return weights / norms


def _solve_or_raise(sums: np.ndarray, n_rows: np.ndarray) -> list[list[float]]:
    if not n_rows.all():
        raise UndeterminedFitError("there are no usable rows to fit")
    weights = solve(sums)
    if np.isnan(weights).any():
        raise UndeterminedFitError(
            "the features are linearly dependent over the usable rows"
        )
    return weights.tolist()


def fit(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Fit a linear model in one pass over the rows whose features and label are all finite."""
    *counts, sums = gram.compute_column_gram(df, [*features, label]).first()
    row_counts = RowCounts(*counts).report("least squares")
    (weights,) = _solve_or_raise(np.array([sums]), np.array([row_counts.n_used]))
    return LinearFit(features, weights, row_counts)


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_folds: int = folds.N_FOLDS,
) -> CrossValidation:
    """Cross-validate on contiguous folds ordered by ``key``, and also fit a model on all rows.

    After fold assignment, one pass fits all models and a second evaluates them, regardless of
    the number of folds: each model's Gram matrix is the sum of those of its training folds.
    """
    folds_df, row_counts = folds.split_into_folds(
        df, key, all_finite([*features, label]), n_folds
    )
    grams = sorted(
        gram.compute_column_gram(folds_df, [*features, label], ["fold"]).collect()
    )
    n_valid = np.array([row["n_used"] for row in grams])
    train_mask = np.vstack([1 - np.eye(n_folds, dtype=int), np.ones(n_folds, int)])
    n_train = train_mask @ n_valid
    *fold_weights, weights = _solve_or_raise(
        train_mask @ [row["sums"] for row in grams], n_train
    )

    fold_weight_exprs = [
        f"array({', '.join(map(double, by_fold))})[fold]"
        for by_fold in zip(*fold_weights)
    ]
    errors_df = folds_df.groupBy("fold").agg(
        mean_absolute_error(_weighted_sum(features, fold_weight_exprs), col(label)),
        mean_absolute_error(_weighted_sum(features, map(double, weights)), col(label)),
    )
    fold_ids, valid_mae, train_mae = zip(*sorted(errors_df.collect()))
    return CrossValidation(
        folds=list(
            map(FoldError, fold_ids, n_train.tolist(), n_valid.tolist(), valid_mae)
        ),
        fit=LinearFit(features, weights, row_counts),
        train_mae=float(np.average(train_mae, weights=n_valid)),
    )


def fit_per_group(
    df: DataFrame, features: Sequence[str], label: str, key: str
) -> DataFrame:
    """Fit one model for each non-null ``key`` that has at least one valid row.

    Returns the key, ``n_used``, ``status``, ``weights`` and ``mae``. ``status`` is ``too_few``
    unless there are more rows than features, and otherwise ``singular`` or ``fitted``. Only
    fitted groups have weights and a training error. Both passes aggregate before the shuffle,
    so a group's rows are never gathered into a single task.
    """
    n_features = len(features)

    @arrow_udf("array<double>")
    def solve_weights(sums: pa.Array) -> pa.Array:
        triangles = to_dense_matrix(sums, (n_features + 1) * (n_features + 2) // 2)
        return matrix_to_list_array(solve(triangles))

    columns = [*features, label]
    status = (
        when(col("n_used") <= n_features, "too_few")
        .when(isnan(col("weights")[0]), "singular")
        .otherwise("fitted")
    )
    groups_df = checkpointed(
        gram.compute_column_gram(df, columns, [key])
        .select(key, *RowCounts._fields, solve_weights("sums").alias("weights"))
        .withColumn("status", status)
        .withColumn("weights", when(col("status") == "fitted", col("weights")))
    )
    RowCounts(*groups_df.agg(*map(F.sum, RowCounts._fields)).first()).report(
        "least squares per group"
    )
    models_df = groups_df.filter(col(key).isNotNull() & (col("n_used") > 0))

    fitted_df = models_df.filter(col("status") == "fitted").select(
        key, "n_used", "weights"
    )
    prediction = _weighted_sum(features, [f"weights[{i}]" for i in range(n_features)])
    errors_df = (
        join_group_values(df.filter(all_finite(columns)), fitted_df, key, size="n_used")
        .groupBy(key)
        .agg(mean_absolute_error(prediction, col(label)).alias("mae"))
    )
    return models_df.join(errors_df, key, "left").select(
        key, "n_used", "status", "weights", "mae"
    )
