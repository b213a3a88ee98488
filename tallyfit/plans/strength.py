"""Least-squares models of concrete strength.

A specimen is valid if its eight features and its strength are all non-null and finite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyfit.functions.parsing import finite_or_null
from tallyfit.ml.gradient_descent import LinearDescent
from tallyfit.ml.training import fit_standardised
from tallyfit.operators import folds, gram, least_squares
from tallyfit.operators.usable import all_finite, assemble_features
from tallyfit.sources.tables import (
    CONCRETE_FEATURES,
    read_table,
    create_small_dataframe,
)

LABEL = "strength"
MEASURES = (*CONCRETE_FEATURES, LABEL)


def _read_specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "concrete_train")


def assemble_training_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build labelled feature vectors from valid specimens, appending a constant 1 for the bias."""
    return assemble_features(
        _read_specimens(spark, sf_dir).select("row_id", *MEASURES), kept=["row_id"]
    )


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid specimen a position in file order and a cross-validation fold."""
    valid_specimens = _read_specimens(spark, sf_dir).filter(all_finite(MEASURES))
    return folds.with_position_and_fold(valid_specimens.select("row_id"), "row_id")


def gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gram matrix of the features and label, from which models can be fitted later."""
    return gram.explode_gram(
        gram.compute_column_gram(_read_specimens(spark, sf_dir), MEASURES),
        len(MEASURES),
    )


def ols_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an OLS model and return its weights. Linearly dependent features raise an error."""
    model = least_squares.fit(_read_specimens(spark, sf_dir), CONCRETE_FEATURES, LABEL)
    return model.to_table(spark)


def ols_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each test specimen's strength with OLS, returning null if any feature is invalid."""
    model = least_squares.fit(_read_specimens(spark, sf_dir), CONCRETE_FEATURES, LABEL)
    test_df = read_table(spark, sf_dir, "concrete_test")
    return test_df.select("row_id", model.prediction().alias("prediction"))


def ols_cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate on five contiguous folds and return the mean absolute error per fold."""
    cv_result = least_squares.cross_validate(
        _read_specimens(spark, sf_dir), CONCRETE_FEATURES, LABEL, key="row_id"
    )
    schema = "fold int, n_train bigint, n_valid bigint, mae double"
    return create_small_dataframe(spark, cv_result.folds, schema)


def ols_holdout_mae(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute holdout MAE against strengths measured later, and count unscored rows by reason."""
    predictions = ols_predict(spark, sf_dir).withColumn("is_tested", lit(True))
    targets = read_table(spark, sf_dir, "concrete_test_targets")
    prediction = col("prediction")
    is_tested = col("is_tested")
    target = finite_or_null(col("target"))
    return predictions.join(targets, "row_id", "full").agg(
        count(prediction - target).alias("n_scored"),
        count_if(is_tested & prediction.isNull()).alias("n_bad_features"),
        count_if(prediction.isNotNull() & target.isNull()).alias("n_no_target"),
        count_if(is_tested.isNull()).alias("n_orphan_targets"),
        least_squares.mean_absolute_error(prediction, target).alias("mae"),
    )


def ols_per_plant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one OLS model per plant. If a plant cannot be fitted, ``status`` gives the reason."""
    plant_models = least_squares.fit_per_group(
        _read_specimens(spark, sf_dir), CONCRETE_FEATURES, LABEL, key="plant_id"
    )
    weights = [
        col("weights")[i].alias(f"w_{name}") for i, name in enumerate(CONCRETE_FEATURES)
    ]
    return plant_models.select("plant_id", "n_used", "status", *weights, "mae")


def linear_gd_scaled_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run gradient descent on standardised features and return scaled and original-unit weights."""
    estimator = LinearDescent(labelCol=LABEL, handleInvalid="skip")
    scaled, unscaled = fit_standardised(
        estimator, _read_specimens(spark, sf_dir), CONCRETE_FEATURES
    )
    rows = [
        *zip(CONCRETE_FEATURES, scaled.weights, unscaled.weights),
        ("bias", scaled.bias, unscaled.bias),
    ]
    return create_small_dataframe(
        spark, rows, "term string, scaled_weight double, weight double"
    )
