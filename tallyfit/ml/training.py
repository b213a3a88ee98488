"""Training workflows for the gradient descent estimators beyond a plain ``fit``."""

import math
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, when

from tallyfit.functions.parsing import prevent_inlining
from tallyfit.functions.vectors import log_loss
from tallyfit.ml.gradient_descent import (
    DescentEstimator,
    DescentModel,
    DivergenceError,
    LinearDescent,
    LogisticDescent,
)
from tallyfit.ml.optimize import descend, last_step, minimize_log_loss
from tallyfit.operators import folds
from tallyfit.operators.moments import deviation_of
from tallyfit.operators.roc import roc_auc
from tallyfit.operators.usable import RowCounts, all_finite
from tallyfit.sources.tables import create_small_dataframe
from tallyfit.sources.versioned import VersionedTable

LOSS_CURVE_SCHEMA = "step int, weights array<double>, bias double, loss double"


class Trial(NamedTuple):
    """The result of one hyperparameter setting; ``model`` and ``mse`` are None if it diverged."""

    n_steps: int
    step_size: float
    model: DescentModel | None
    mse: float | None


def sweep_steps(
    estimator: LinearDescent,
    dataset: DataFrame,
    param_grid: Sequence[tuple[int, float]],
) -> list[Trial]:
    """Evaluate several ``(n_steps, step_size)`` settings, reusing the same Gram matrix.

    A setting has diverged if its final error exceeds that of the all-zero model.
    """
    examples, trials = estimator.examples(dataset), []
    with estimator.loss(examples) as loss:
        (initial_loss,), _ = loss(examples.origin())
        for n_steps, step_size in param_grid:
            (coefs,), (final_loss,) = last_step(
                descend(loss, examples.origin(), n_steps, step_size)
            )
            if final_loss <= initial_loss:
                model = (
                    estimator.copy()
                    .setMaxIter(n_steps)
                    .setStepSize(step_size)
                    .to_model(coefs)
                )
                trials.append(Trial(n_steps, step_size, model, 2 * float(final_loss)))
            else:
                trials.append(Trial(n_steps, step_size, None, None))
    return trials


class StandardisedFit(NamedTuple):
    """The same model expressed on the standardised and the original feature scales."""

    scaled: DescentModel
    original: DescentModel


def fit_standardised(
    estimator: DescentEstimator, dataset: DataFrame, feature_cols: Sequence[str]
) -> StandardisedFit:
    """Fit on features scaled to zero mean and unit variance, so one step size suits them all.

    A constant column is scaled to 0 and gets zero weight.
    """
    label_col = estimator.getLabelCol()
    n_valid, means, stddevs = (
        dataset.filter(all_finite([*feature_cols, label_col]))
        .agg(
            count("*"),
            array(*map(avg, feature_cols)),
            array(*map(deviation_of, feature_cols)),
        )
        .first()
    )
    if n_valid < 2:
        raise ValueError("standardising needs at least two usable rows")
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    vector = array(*[(col(x) - m) * s for x, m, s in zip(feature_cols, means, scales)])
    scaled_model = estimator.fit(
        dataset.select(vector.alias(estimator.getFeaturesCol()), label_col),
        {estimator.numFeatures: len(feature_cols)},
    )
    weights = np.multiply(scaled_model.weights, scales)
    unscaled_model = estimator.to_model(
        np.append(weights, scaled_model.bias - weights @ means)
    )
    return StandardisedFit(scaled_model, unscaled_model)


def fit_with_checkpoints(
    estimator: DescentEstimator,
    dataset: DataFrame,
    curve_table: VersionedTable,
    save_every: int = 50,
) -> DescentModel:
    """Train up to ``maxIter`` steps, resuming from the last checkpoint in ``curve_table``, if any.

    The table gets one row per step, with schema :data:`LOSS_CURVE_SCHEMA`. It is committed every
    ``save_every`` steps and at the end, so an interrupted job loses at most that many steps.
    """
    examples = estimator.examples(dataset)
    step_size = estimator.getStepSize()
    config = [
        type(estimator).__name__,
        estimator.getLabelCol(),
        examples.width,
        step_size,
    ]
    checkpoint = curve_table.progress()
    if checkpoint and checkpoint["setup"] != config:
        raise ValueError(
            f"{curve_table.folder} was trained with {checkpoint['setup']}, not with {config}"
        )
    start_step = checkpoint["step"] if checkpoint else 0
    coefficients = (
        np.array([checkpoint["coefficients"]]) if checkpoint else examples.origin()
    )
    if checkpoint and start_step >= estimator.getMaxIter():
        return estimator.to_model(coefficients[0])

    with estimator.loss(examples) as loss:
        steps = descend(
            loss, coefficients, estimator.getMaxIter() - start_step, step_size
        )
        pending_rows = []
        for step_num, step in islice(
            enumerate(steps, start_step), 1 if checkpoint else 0, None
        ):
            model = estimator.to_model(step.coefficients[0])
            pending_rows.append(
                (step_num, model.weights, model.bias, step.losses.item())
            )
            if len(pending_rows) == save_every or step_num == estimator.getMaxIter():
                state = {"step": step_num, "coefficients": [*model.weights, model.bias]}
                curve_df = create_small_dataframe(
                    dataset.sparkSession, pending_rows, LOSS_CURVE_SCHEMA
                ).coalesce(1)
                curve_table.append(curve_df, progress={"setup": config, **state})
                pending_rows = []
    return model


class ConvergedFit(NamedTuple):
    """A logistic model trained to convergence, with its training statistics."""

    model: DescentModel
    tally: RowCounts
    log_loss: float
    n_iterations: int


def fit_to_convergence(
    estimator: LogisticDescent,
    dataset: DataFrame,
    tolerance: float = 1e-6,
    max_iter: int = 200,
) -> ConvergedFit:
    """Minimise the estimator's loss until no element of the gradient exceeds ``tolerance``."""
    with estimator.loss(estimator.examples(dataset)) as loss:
        # L-BFGS measures the gradient on standardised features, so it needs a tighter tolerance.
        profile = loss.blocks.profile
        max_rms = math.sqrt(profile.sum_xx.max() / profile.tally.n_used)
        result = minimize_log_loss(loss, 0.0, max_iter, tolerance / max_rms / 1000)
        (final_loss,), (gradient,) = loss(result.coefficients)
    if not np.abs(gradient).max() <= tolerance:
        raise DivergenceError(f"the fit did not converge within {max_iter} iterations")
    model = estimator.to_model(result.coefficients[0])
    return ConvergedFit(model, loss.tally, float(final_loss), result.n_iterations[0])


def cross_validate(
    estimator: LogisticDescent,
    dataset: DataFrame,
    key: str,
    n_folds: int = folds.N_FOLDS,
) -> DataFrame:
    """Cross-validate and return ``n_valid``, ``log_loss`` and ``auc`` per contiguous ``fold``.

    Only rows labelled 0 or 1 are used. The models train together to share every data pass, each
    with the labels of its validation fold masked.
    """
    examples = estimator.examples(dataset)
    label_col = estimator.getLabelCol()
    fold = col("fold")
    is_eligible = examples.usable() & col(label_col).isin(0, 1)
    folds_df = folds.split_into_folds(dataset, key, is_eligible, n_folds).rows
    masked = examples._replace(
        rows=folds_df, labels=[when(fold != i, col(label_col)) for i in range(n_folds)]
    )
    with estimator.loss(masked) as loss:
        steps = descend(
            loss, masked.origin(), estimator.getMaxIter(), estimator.getStepSize()
        )
        models = [estimator.to_model(coefs) for coefs in last_step(steps).coefficients]

    margin = coalesce(
        *[when(fold == i, m.margin(folds_df)) for i, m in enumerate(models)]
    )
    scored_df = folds_df.select(
        "fold", label_col, prevent_inlining(margin).alias("margin")
    )
    losses_df = scored_df.groupBy("fold").agg(
        count("*").alias("n_valid"),
        avg(log_loss(col("margin"), col(label_col))).alias("log_loss"),
    )
    return losses_df.join(
        roc_auc(scored_df, "margin", label_col, ["fold"]).select("fold", "auc"), "fold"
    )
