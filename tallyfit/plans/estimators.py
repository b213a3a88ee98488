"""Training, saving, scoring and evaluating linear and logistic models on ``feature_rows``.

A vector is valid if it has exactly three finite elements. Training skips and reports rows with an
invalid vector or label; scoring returns null for invalid vectors.
"""

from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from tallyfit.functions.parsing import prevent_inlining
from tallyfit.functions.vectors import fast_round
from tallyfit.ml import training
from tallyfit.ml.gradient_descent import (
    DescentEstimator,
    DescentModel,
    LinearDescent,
    LinearDescentModel,
    LogisticDescent,
    LogisticDescentModel,
)
from tallyfit.operators import roc
from tallyfit.session import map_concurrently
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import read_table, create_small_dataframe
from tallyfit.sources.versioned import VersionedTable

TERMS = ("x1", "x2", "x3", "bias")
WIDTH = len(TERMS) - 1

# Training configurations with fewer iterations than the estimators' defaults.
QUICK_LINEAR = {"maxIter": 100, "stepSize": 1.0}
QUICK_LOGISTIC = {"maxIter": 20, "stepSize": 0.75}

SWEEP_SETTINGS = ((1500, 0.05), (1000, 0.1), (100, 0.05), (100, 1.0), (100, 1.2))

_COEFFICIENT_COLUMNS = "w1 double, w2 double, w3 double, bias double"

SEGMENT_SCORES_REPORT = """
    SELECT segment,
           count(*) AS n_rows,
           count(prediction) AS n_scored,
           avg(prediction) AS mean_prediction,
           avg(probability) AS mean_probability
    FROM (SELECT segment,
                 linear_score(features) AS prediction,
                 logistic_score(features) AS probability
          FROM {rows})
    GROUP BY segment
"""


def known_linear_model() -> LinearDescentModel:
    """Return the reference linear model assumed to generate the labels."""
    return LinearDescentModel([2.1, 0.4, -0.5], 1.0)


def known_logistic_model() -> LogisticDescentModel:
    """Return the reference logistic model assumed to generate the soft labels and outcomes."""
    return LogisticDescentModel(
        [2.7, -2.3, 0.3], 1.0, labelCol="soft_label", predictionCol="probability"
    )


def _read_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "feature_rows")


def _linear(**params: Any) -> LinearDescent:
    return LinearDescent(numFeatures=WIDTH, handleInvalid="skip", **params)


def _logistic(label: str = "soft_label", **params: Any) -> LogisticDescent:
    estimator = LogisticDescent(numFeatures=WIDTH, handleInvalid="skip", **params)
    return estimator.setLabelCol(label).setPredictionCol("probability")


def _coefficients(model: DescentModel) -> tuple[float, ...]:
    return (*model.weights, model.bias)


def _weight_report(spark: SparkSession, model: DescentModel) -> DataFrame:
    rows = [(*term, *model.summary.tally) for term in zip(TERMS, _coefficients(model))]
    return create_small_dataframe(
        spark, rows, "term string, weight double, n_used bigint, n_rejected bigint"
    )


def _score_rows(
    model: DescentModel | PipelineModel, rows: DataFrame, label: str
) -> DataFrame:
    return model.transform(rows.select("row_id", label, "features")).drop("features")


def _score_with_reloaded(estimator: DescentEstimator, rows: DataFrame) -> DataFrame:
    model_path = f"{create_scratch_folder(rows.sparkSession, 'models')}/model"
    Pipeline(stages=[estimator]).fit(rows).write().overwrite().save(model_path)
    return _score_rows(PipelineModel.load(model_path), rows, estimator.getLabelCol())


def linear_gd_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit linear model weights with the default 1500 iterations and step size 0.05."""
    return _weight_report(spark, _linear().fit(_read_feature_rows(spark, sf_dir)))


def logistic_gd_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit logistic weights to soft labels with the default 1000 iterations and step size 0.75."""
    return _weight_report(spark, _logistic().fit(_read_feature_rows(spark, sf_dir)))


def linear_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's prediction from the reference linear model."""
    return _score_rows(known_linear_model(), _read_feature_rows(spark, sf_dir), "label")


def logistic_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's probability from the reference logistic model."""
    return _score_rows(
        known_logistic_model(), _read_feature_rows(spark, sf_dir), "soft_label"
    )


def linear_model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a linear model, then score every row with the reloaded model."""
    return _score_with_reloaded(
        _linear(**QUICK_LINEAR), _read_feature_rows(spark, sf_dir)
    )


def logistic_model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a logistic model, then score every row with the reloaded model."""
    return _score_with_reloaded(
        _logistic(**QUICK_LOGISTIC), _read_feature_rows(spark, sf_dir)
    )


def saved_estimator_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save both unfitted estimators, then load and fit them, as in a scheduled retraining job."""
    df = _read_feature_rows(spark, sf_dir)
    base_path = create_scratch_folder(spark, "estimators")
    estimators = {
        "linear": _linear(**QUICK_LINEAR),
        "logistic": _logistic(**QUICK_LOGISTIC),
    }

    def refit(name: str) -> list[tuple]:
        Pipeline(stages=[estimators[name]]).save(f"{base_path}/{name}")
        (model,) = Pipeline.load(f"{base_path}/{name}").fit(df).stages
        hyperparams = (model.getMaxIter(), model.getStepSize())
        return [
            (name, *term, *hyperparams) for term in zip(TERMS, _coefficients(model))
        ]

    linear, logistic = map_concurrently(spark, refit, estimators)
    schema = "model string, term string, weight double, n_steps int, step_size double"
    return create_small_dataframe(spark, linear + logistic, schema)


def sql_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register both reference models as SQL functions and compute mean scores per segment."""
    known_linear_model().register(spark, "linear_score")
    known_logistic_model().register(spark, "logistic_score")
    return spark.sql(SEGMENT_SCORES_REPORT, rows=_read_feature_rows(spark, sf_dir))


def mean_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each reference model's mean loss gradient to check how well it fits the data."""
    df = _read_feature_rows(spark, sf_dir)
    linear, logistic = (
        model.mean_gradient(df).withColumn("model", lit(name))
        for name, model in (
            ("linear", known_linear_model()),
            ("logistic", known_logistic_model()),
        )
    )
    return (
        linear.unionByName(logistic)
        .withColumn("term", lit(list(TERMS)))
        .select("model", "n_used", inline(arrays_zip("term", "gradient")))
        .select("model", "term", "n_used", "gradient")
    )


def _labelled_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reference logistic model's margins, rounded so ties match across platforms."""
    df = _read_feature_rows(spark, sf_dir)
    score = fast_round(known_logistic_model().margin(df), 6)
    return df.select("segment", "outcome", prevent_inlining(score).alias("score"))


def roc_auc_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reference logistic model's exact ROC AUC per segment."""
    return roc.roc_auc(_labelled_scores(spark, sf_dir), "score", "outcome", ["segment"])


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the reference logistic model's full ROC curve for threshold selection."""
    return roc.roc_points(_labelled_scores(spark, sf_dir), "score", "outcome")


def binned_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the reference logistic model's ROC AUC over all segments in a single pass."""
    return roc.estimate_auc(_labelled_scores(spark, sf_dir), "score", "outcome")


def linear_gd_step_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare five linear gradient descent configurations and flag those that diverge."""
    rows = []
    trials = training.sweep_steps(
        _linear(), _read_feature_rows(spark, sf_dir), SWEEP_SETTINGS
    )
    for setting_id, (n_steps, step_size, model, mse) in enumerate(trials, 1):
        coefficients = _coefficients(model) if model else [None] * len(TERMS)
        rows.append((setting_id, n_steps, step_size, model is None, *coefficients, mse))
    settings_schema = "setting int, n_steps int, step_size double, diverged boolean"
    return create_small_dataframe(
        spark, rows, f"{settings_schema}, {_COEFFICIENT_COLUMNS}, mse double"
    )


def logistic_gd_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loss curve of a 20-iteration logistic fit resumed from a checkpoint halfway."""
    df = _read_feature_rows(spark, sf_dir)
    checkpoint_dir = create_scratch_folder(spark, "loss-curve")
    for max_iter in (10, 20):
        checkpoints = VersionedTable(spark, checkpoint_dir)
        training.fit_with_checkpoints(
            _logistic("outcome", maxIter=max_iter), df, checkpoints
        )
    weights = [col("weights")[i].alias(f"w{i + 1}") for i in range(WIDTH)]
    return checkpoints.read().select(
        "step", *weights, "bias", col("loss").alias("log_loss")
    )


def logistic_gd_cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the logistic estimator's log loss and ROC AUC on five contiguous folds."""
    estimator = _logistic("outcome", **QUICK_LOGISTIC)
    return training.cross_validate(
        estimator, _read_feature_rows(spark, sf_dir), "row_id"
    )


def logistic_fit_to_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic model to the soft labels until convergence."""
    result = training.fit_to_convergence(_logistic(), _read_feature_rows(spark, sf_dir))
    return create_small_dataframe(
        spark,
        [
            (
                result.tally.n_used,
                *_coefficients(result.model),
                result.log_loss,
                result.n_iterations,
            )
        ],
        f"n_used bigint, {_COEFFICIENT_COLUMNS}, log_loss double, n_iterations int",
    )
