"""Spark ML stages for linear and logistic regression with full-batch gradient descent.

Both start from zero weights, fit an intercept and run exactly ``maxIter`` iterations with a fixed
``stepSize``, without feature scaling, regularization or early stopping. Features may be numeric
arrays or ML vectors, dense or sparse.
"""

import re
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasStepSize,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, when

from tallyfit.functions.parsing import finite_or_null
from tallyfit.functions.sql_text import double
from tallyfit.functions.vectors import VectorColumn, array_dot_sql, sigmoid
from tallyfit.ml import losses
from tallyfit.ml.examples import Examples, HasVectorWidth
from tallyfit.ml.optimize import descend
from tallyfit.ml.persistence import StoredModel, StoredSettings
from tallyfit.operators.usable import RowCounts
from tallyfit.sources.tables import create_small_dataframe


class DivergenceError(ArithmeticError):
    """Raised when training diverges and produces no usable weights."""


class TrainingSummary(NamedTuple):
    """Training row counts and loss history, with the initial loss followed by one per iteration.

    ``method`` is the aggregation method used for the last gradient, and ``n_passes`` is the
    number of full passes over the data.
    """

    tally: RowCounts
    loss_history: list[float]
    method: str
    n_passes: int


class _DescentParams(
    HasVectorWidth,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasHandleInvalid,
):
    def setFeaturesCol(self, value: str) -> Self:
        """Set the name of the features column."""
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> Self:
        """Set the name of the label column."""
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str) -> Self:
        """Set the name of the prediction column."""
        return self._set(predictionCol=value)

    @abstractmethod
    def _label(self) -> Column:
        """Return the label as a double, or null if it is invalid."""


class _LinearParams(_DescentParams):
    def _label(self) -> Column:
        return finite_or_null(col(self.getLabelCol()).cast("double"))


class _LogisticParams(_DescentParams):
    def _label(self) -> Column:
        label = col(self.getLabelCol()).cast("double")
        return when(label.between(0, 1), label)


class DescentModel(StoredModel, _DescentParams):
    """Base class for fitted models with ``weights`` and a ``bias``.

    Scoring is a column expression, so it also works on streaming DataFrames.
    """

    DATA_SCHEMA = "weights array<double>, bias double"
    _LINK_SQL: str

    def __init__(self, weights: Sequence[float], bias: float, **params: Any):
        super().__init__()
        if not len(weights) or not np.isfinite([*weights, bias]).all():
            raise ValueError(
                "a model needs at least one weight, and finite values only"
            )
        self.weights = tuple(float(weight) for weight in weights)
        self.bias = float(bias)
        self.summary: TrainingSummary | None = None
        self._set(**params)

    @abstractmethod
    def _link(self, margin: Column) -> Column:
        """Convert a margin to a prediction with the inverse link function."""

    def margin(self, dataset: DataFrame) -> Column:
        """Return ``features . weights + bias``, or null for an incomplete or non-finite vector."""
        return (
            VectorColumn(dataset, self.getFeaturesCol()).dot(self.weights) + self.bias
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getPredictionCol() in dataset.columns:
            raise ValueError(f"column {self.getPredictionCol()!r} already exists")
        return dataset.withColumn(
            self.getPredictionCol(), self._link(self.margin(dataset))
        )

    def mean_gradient(self, dataset: DataFrame) -> DataFrame:
        """Return one row with ``n_used`` and the mean loss ``gradient``, with the bias term last.

        The gradient is zero at the optimum. Its elements are null if there are no valid rows.
        """
        elements = VectorColumn(dataset, self.getFeaturesCol()).elements(
            len(self.weights)
        )
        residual = col("_residual")
        weight_gradients = [avg(element * residual) for element in elements]
        return dataset.withColumn(
            "_residual", self._link(self.margin(dataset)) - self._label()
        ).agg(
            count(residual).alias("n_used"),
            array(*weight_gradients, avg(residual)).alias("gradient"),
        )

    def register(self, spark: SparkSession, name: str) -> None:
        """Make ``name(array<double>)`` score in this session's SQL. Spark inlines the call."""
        if not re.fullmatch(r"[A-Za-z_]\w*", name):
            raise ValueError(f"{name!r} is not a plain function name")
        margin_sql = f"{array_dot_sql('x', self.weights)} + {double(self.bias)}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) RETURNS DOUBLE "
            f"RETURN {self._LINK_SQL.format(margin_sql)}"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, [(self.weights, self.bias)], self.DATA_SCHEMA
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(*table.first())


class LinearDescentModel(DescentModel, _LinearParams):
    """Predicts ``features . weights + bias``."""

    _LINK_SQL = "{}"

    def _link(self, margin: Column) -> Column:
        return margin


class LogisticDescentModel(DescentModel, _LogisticParams):
    """Predicts the probability ``sigmoid(features . weights + bias)``, with no threshold."""

    _LINK_SQL = "1 / (1 + exp(-({})))"

    def _link(self, margin: Column) -> Column:
        return sigmoid(margin)


class DescentEstimator(Estimator, _DescentParams, StoredSettings):
    """Base class for the linear and logistic regression estimators.

    By default, fitting fails if any row has an invalid vector or label. With
    ``handleInvalid="skip"``, such rows are skipped, logged and counted in the model's ``summary``.

    With ``method="rows"``, every iteration is a full pass over the data. The default, ``"auto"``,
    computes the same gradients, up to rounding error, from precomputed statistics where possible:
    sums of products for linear regression, and a grid for logistic regression with up to about
    four features of moderate range.
    """

    method = Param(Params._dummy(), "method", "auto or rows", TypeConverters.toString)

    _MODEL: type[DescentModel]
    _DEFAULTS: dict[str, Any]

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(handleInvalid="error", method="auto", **self._DEFAULTS)
        self._set(**params)

    def setMaxIter(self, value: int) -> Self:
        """Set the number of iterations."""
        return self._set(maxIter=value)

    def setStepSize(self, value: float) -> Self:
        """Set the step size (learning rate)."""
        return self._set(stepSize=value)

    @abstractmethod
    def _loss_of(
        self, examples: Examples, by_rows: bool
    ) -> AbstractContextManager[losses.Loss]:
        """Return a context manager for the loss function that this estimator minimizes."""

    def examples(self, dataset: DataFrame) -> Examples:
        """Build training examples from the configured features and label columns."""
        return Examples(
            dataset, self.getFeaturesCol(), [self._label()], self.vector_width(dataset)
        )

    @contextmanager
    def loss(self, examples: Examples) -> Iterator[losses.Loss]:
        """Validate params, apply ``handleInvalid`` and yield the loss over the valid examples."""
        if self.getHandleInvalid() not in ("error", "skip"):
            raise ValueError("handleInvalid must be 'error' or 'skip'")
        method = self.getOrDefault(self.method)
        if method not in ("auto", "rows"):
            raise ValueError("method must be 'auto' or 'rows'")
        if self.getMaxIter() < 0 or not self.getStepSize() > 0:
            raise ValueError(
                "maxIter must not be negative, and stepSize must be positive"
            )
        with self._loss_of(examples, by_rows=method == "rows") as loss:
            n_used, n_rejected = loss.tally
            if n_rejected and self.getHandleInvalid() == "error":
                raise ValueError(
                    f"{n_rejected} rows have an invalid vector or label; "
                    "set handleInvalid='skip' to leave them out"
                )
            loss.tally.report(type(self).__name__)
            if not n_used:
                raise ValueError("there are no usable rows to fit")
            yield loss

    def to_model(self, coefficients: np.ndarray) -> DescentModel:
        """Create a model with this estimator's params from ``coefficients`` (bias last)."""
        if not np.isfinite(coefficients).all():
            raise DivergenceError(
                "the weights are not finite; lower stepSize or scale features"
            )
        return self._copyValues(self._MODEL(coefficients[:-1], coefficients[-1]))

    def _fit(self, dataset: DataFrame) -> DescentModel:
        examples = self.examples(dataset)
        loss_history = []
        with self.loss(examples) as loss:
            for step in descend(
                loss, examples.origin(), self.getMaxIter(), self.getStepSize()
            ):
                loss_history.append(step.losses.item())
                if not np.isfinite(step.coefficients).all():
                    break
        model = self.to_model(step.coefficients[0])
        model.summary = TrainingSummary(
            loss.tally, loss_history, loss.method, loss.n_passes
        )
        return model


class LinearDescent(DescentEstimator, _LinearParams):
    """Minimizes half the mean squared error. Any finite label is valid."""

    _MODEL = LinearDescentModel
    _DEFAULTS = {"maxIter": 1500, "stepSize": 0.05}

    def _loss_of(
        self, examples: Examples, by_rows: bool
    ) -> AbstractContextManager[losses.Loss]:
        return losses.squared_loss_of(examples, by_rows)


class LogisticDescent(DescentEstimator, _LogisticParams):
    """Minimizes the mean log loss. Unlike MLlib, it accepts soft labels in [0, 1]."""

    _MODEL = LogisticDescentModel
    _DEFAULTS = {"maxIter": 1000, "stepSize": 0.75}

    def _loss_of(
        self, examples: Examples, by_rows: bool
    ) -> AbstractContextManager[losses.Loss]:
        return losses.log_loss_of(examples, by_rows)
