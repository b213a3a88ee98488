"""Streaming jobs for model fitting and scoring."""

from abc import abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.ml.comment_models import label_probabilities
from tallyfit.ml.gradient_descent import LinearDescentModel, LogisticDescentModel
from tallyfit.operators import gram, least_squares
from tallyfit.operators.usable import RowCounts
from tallyfit.sources.tables import CONCRETE_FEATURES
from tallyfit.streaming.base import SMALL_STATE_SETTINGS, StreamJob


class LeastSquaresRefresh(StreamJob):
    """Maintains least-squares weights over all rows. The state is one row of Gram matrix entries.

    The weights are null while the system is underdetermined.
    """

    INPUTS = ("concrete_train",)
    SETTINGS = SMALL_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] = CONCRETE_FEATURES,
        label: str = "strength",
    ):
        super().__init__(spark, folder)
        self._features, self._label = features, label

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        gram_sums = gram.compute_column_gram(df, [*self._features, self._label])
        return self._publish(gram_sums, "complete", self._weights)

    def _weights(self, totals: DataFrame) -> DataFrame:
        ((n_used, n_rejected, gram_sums),) = totals.collect()
        (solution,) = least_squares.solve(np.array([gram_sums]))
        weights = [None if np.isnan(weight) else weight for weight in solution]
        fit = least_squares.LinearFit(
            self._features, weights, RowCounts(n_used, n_rejected)
        )
        return fit.to_table(self.spark).coalesce(1)


class _ScoringJob(StreamJob):
    """Appends scores using Spark's file sink, whose metadata log ensures exactly-once output."""

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Score a streaming DataFrame."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            self._score(df)
            .writeStream.format("parquet")
            .option("path", self._scores_path)
        )

    @property
    def _scores_path(self) -> str:
        return f"{self.folder}/scores"

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._scores_path)


class VectorScoring(_ScoringJob):
    """Scores feature vectors with saved linear and logistic models.

    Invalid vectors produce null predictions from both models instead of failing the query.
    """

    INPUTS = ("feature_rows",)

    def __init__(
        self, spark: SparkSession, folder: str, linear_path: str, logistic_path: str
    ):
        super().__init__(spark, folder)
        self._linear = LinearDescentModel.load(linear_path).setPredictionCol(
            "prediction"
        )
        self._logistic = LogisticDescentModel.load(logistic_path).setPredictionCol(
            "probability"
        )

    def _score(self, df: DataFrame) -> DataFrame:
        scored = self._logistic.transform(self._linear.transform(df))
        return scored.select("row_id", "prediction", "probability")


class CommentScoring(_ScoringJob):
    """Scores comments for every label with a saved pipeline model."""

    INPUTS = ("comments_test",)

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self._stages = PipelineModel.load(model_path)

    def _score(self, comments: DataFrame) -> DataFrame:
        return label_probabilities(self._stages, comments)
