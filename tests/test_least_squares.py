"""Test least squares against NumPy's solver applied directly to the input rows."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyfit.operators import folds, least_squares
from tallyfit.operators.least_squares import UndeterminedFitError
from tallyfit.plans import strength
from tallyfit.sources.tables import CONCRETE_FEATURES, create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal, read_rows


def test_fit(spark, any_tables, caplog):
    x, y, _, n_rows = brute_force.load_specimens(any_tables)
    weights = zip(CONCRETE_FEATURES, brute_force.least_squares(x, y))
    with caplog.at_level(logging.WARNING):
        fit_df = strength.ols_fit(spark, any_tables)
    assert_rows_equal(fit_df, [(*term, len(y), n_rows - len(y)) for term in weights])
    assert f"left out {n_rows - len(y)} unusable rows of {n_rows}" in caplog.text


def test_cross_validation(spark, any_tables):
    x, y, *_ = brute_force.load_specimens(any_tables)
    sizes = np.bincount(brute_force.folds(len(y))).tolist()
    errors = brute_force.fold_errors(x, y)
    expected = [
        (fold, len(y) - sizes[fold], sizes[fold], errors[fold]) for fold in range(5)
    ]
    assert_rows_equal(strength.ols_cross_validate(spark, any_tables), expected)


def test_predictions_and_holdout_mae(spark, any_tables):
    predictions = brute_force.strength_predictions(any_tables)
    assert_rows_equal(strength.ols_predict(spark, any_tables), predictions.items())

    targets = dict(
        row.values() for row in read_rows(any_tables, "concrete_test_targets")
    )
    valid_preds = {
        key: value for key, value in predictions.items() if value is not None
    }
    scored_keys = [key for key in valid_preds if brute_force.finite(targets.get(key))]
    errors = [abs(valid_preds[key] - targets[key]) for key in scored_keys]
    counts = (
        len(errors),
        len(predictions) - len(valid_preds),
        len(valid_preds) - len(errors),
    )
    expected = (*counts, len(targets.keys() - predictions.keys()), np.mean(errors))
    assert_rows_equal(strength.ols_holdout_mae(spark, any_tables), [expected])


@pytest.mark.parametrize("folder", ["large_tables", "awkward_tables"])
def test_fit_per_plant(spark, request, folder):
    folder = request.getfixturevalue(folder)
    all_x, all_y, plants, _ = brute_force.load_specimens(folder)
    expected = []
    for plant in set(plants.tolist()) - {None}:
        x = all_x[plants == plant]
        y = all_y[plants == plant]
        if len(y) > 8 and np.linalg.matrix_rank(x) == 8:
            weights = brute_force.least_squares(x, y)
            expected.append(
                (plant, len(y), "fitted", *weights, np.abs(x @ weights - y).mean())
            )
        else:
            expected.append(
                (plant, len(y), "singular" if len(y) > 8 else "too_few", *[None] * 9)
            )
    assert {row[2] for row in expected} == {"fitted", "singular", "too_few"}
    assert_rows_equal(strength.ols_per_plant(spark, folder), expected, tolerance=1e-7)


def test_empty_input_returns_no_plants_and_fails_global_fit(spark, empty_tables):
    assert strength.ols_per_plant(spark, empty_tables).count() == 0
    with pytest.raises(UndeterminedFitError, match="no usable rows"):
        strength.ols_fit(spark, empty_tables)
    with pytest.raises(ValueError, match="cannot split 0 usable rows"):
        strength.ols_cross_validate(spark, empty_tables)


@pytest.mark.parametrize("third", ["0D", "a", "0.1D * a + 0.7D * b"])
def test_rejects_linearly_dependent_features(spark, third):
    df = spark.range(50_000).selectExpr("sin(id) AS a", "900 + cos(id) AS b", "id AS y")
    with pytest.raises(UndeterminedFitError, match="linearly dependent"):
        least_squares.fit(df.withColumn("c", expr(third)), ["a", "b", "c"], "y")


@pytest.mark.parametrize("copies", [1, 100, 1000])
def test_fits_nearly_collinear_features_regardless_of_duplicate_rows(spark, copies):
    df = spark.range(1000 * copies).selectExpr(
        "sin(id % 1000) AS a", "cos(id % 1000) AS gap"
    )
    df = df.selectExpr("a", "a + 1e-5 * gap AS b", "2 * a + 3 * b AS y")
    assert least_squares.fit(df, ["a", "b"], "y").weights == pytest.approx(
        [2, 3], abs=0.02
    )


def test_collinearity_check_is_scale_invariant(spark):
    df = spark.range(100).selectExpr(
        "1e-9 * sin(id) AS a", "1e9 * cos(id) AS b", "sin(id) AS y"
    )
    assert least_squares.fit(df, ["a", "b"], "y").weights == pytest.approx([1e9, 0])


def test_cross_validation_raises_when_feature_is_nonzero_in_only_one_fold(spark):
    df = spark.range(50).selectExpr(
        "id", "sin(id) AS a", "if(id < 10, id, 0) AS b", "id AS y"
    )
    with pytest.raises(UndeterminedFitError):
        least_squares.cross_validate(df, ["a", "b"], "y", "id")


def test_both_split_methods_assign_remainder_to_last_fold(spark):
    df = create_small_dataframe(
        spark, [(key**3,) for key in range(11, -12, -1)], "key bigint"
    )
    expected = [((i - 11) ** 3, min(i // 4, 4)) for i in range(23)]
    assert_rows_equal(folds.split_into_folds(df, "key", lit(True)).rows, expected)
    assert_rows_equal(
        folds.with_position_and_fold(df, "key").drop("position"), expected
    )
