"""Test the gradient descent estimators against brute-force reference implementations."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, rand, when

from tallyfit.ml import losses, training
from tallyfit.ml.examples import ExampleBlocks, Examples, packed
from tallyfit.ml.gradient_descent import (
    DivergenceError,
    LinearDescent,
    LinearDescentModel,
    LogisticDescent,
    LogisticDescentModel,
)
from tallyfit.plans import embeddings, estimators, strength
from tallyfit.plans.estimators import TERMS
from tallyfit.sources.tables import CONCRETE_FEATURES, create_small_dataframe
from tallyfit.sources.versioned import VersionedTable
from tests import brute_force
from tests.brute_force import descent_path, sigmoid, add_intercept
from tests.support import assert_rows_equal, read_rows


def _create_training_df(spark, x, y):
    return create_small_dataframe(
        spark, zip(x, y), "features array<double>, label double"
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return 100,000 random rows with labels generated from known coefficients."""
    df = spark.range(100_000).select(*[rand(i * 99).alias(f"x{i}") for i in (1, 2, 3)])
    return df.selectExpr(
        "*",
        "2.1 * x1 + 0.4 * x2 - 0.5 * x3 + 1 AS target",
        "1 / (1 + exp(-(2.7 * x1 - 2.3 * x2 + 0.3 * x3 + 1))) AS share",
    )


@pytest.fixture
def passes(monkeypatch):
    """Spy on ExampleBlocks.sum, recording one entry per pass over the cached blocks."""
    calls, original_sum = [], ExampleBlocks.sum
    monkeypatch.setattr(
        ExampleBlocks, "sum", lambda *args: calls.append(1) or original_sum(*args)
    )
    return calls


@pytest.mark.parametrize(
    ("estimator", "coefficients"),
    [
        (
            LinearDescent(labelCol="target", maxIter=1000, stepSize=0.1),
            [2.1, 0.4, -0.5, 1],
        ),
        (LogisticDescent(labelCol="share"), [2.7, -2.3, 0.3, 1]),
    ],
)
def test_pipeline_and_model_roundtrip_recovers_known_coefficients(
    planted, tmp_path, estimator, coefficients
):
    assembler = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features")
    path = str(tmp_path / "saved")
    Pipeline(stages=[assembler, estimator]).save(path)
    fitted = Pipeline.load(path).fit(planted)
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)

    before, after = fitted.stages[1], loaded.stages[1]
    assert (after.uid, after.weights, after.bias) == (
        before.uid,
        before.weights,
        before.bias,
    )
    assert after.extractParamMap() == before.extractParamMap()
    assert [*after.weights, after.bias] == pytest.approx(coefficients, abs=0.01)
    error = F.abs(col("prediction") - col(estimator.getLabelCol()))
    assert loaded.transform(planted).agg(count_if(error < 0.01)).first()[0] == 100_000


def test_default_fits_match_reference(spark, any_tables, passes):
    x, y, n_rejected = brute_force.examples(any_tables, "label")
    expected = [
        (*t, len(y), n_rejected) for t in zip(TERMS, descent_path(x, y, 1500, 0.05)[-1])
    ]
    assert_rows_equal(
        estimators.linear_gd_fit(spark, any_tables), expected, tolerance=1e-11
    )

    x, y, n_rejected = brute_force.examples(any_tables, "soft_label")
    weights = descent_path(x, y, 1000, 0.75, sigmoid)[-1]
    expected = [(*term, len(y), n_rejected) for term in zip(TERMS, weights)]
    assert_rows_equal(
        estimators.logistic_gd_fit(spark, any_tables), expected, tolerance=1e-11
    )
    assert len(passes) <= 2


def test_saved_models_and_estimators_match_reference(spark, any_tables):
    linear = descent_path(*brute_force.examples(any_tables, "label")[:2], 100, 1.0)[-1]
    logistic = descent_path(
        *brute_force.examples(any_tables, "soft_label")[:2], 20, 0.75, sigmoid
    )

    def score_rows(label_col, predict):
        for row in read_rows(any_tables, "feature_rows"):
            x = row["features"]
            yield row["row_id"], row[label_col], (
                predict([*x, 1]) if brute_force.is_valid(x) else None
            )

    assert_rows_equal(
        estimators.linear_model_roundtrip(spark, any_tables),
        score_rows("label", linear.dot),
    )
    assert_rows_equal(
        estimators.logistic_model_roundtrip(spark, any_tables),
        score_rows("soft_label", lambda x: sigmoid(logistic[-1] @ x)),
    )
    assert_rows_equal(
        estimators.saved_estimator_refit(spark, any_tables),
        [("linear", *term, 100, 1.0) for term in zip(TERMS, linear)]
        + [("logistic", *term, 20, 0.75) for term in zip(TERMS, logistic[-1])],
    )


def test_step_sweep_flags_only_the_diverging_setting(spark, any_tables):
    x, y, _ = brute_force.examples(any_tables, "label")
    expected = []
    for setting_id, params in enumerate(estimators.SWEEP_SETTINGS[:-1], 1):
        weights = descent_path(x, y, *params)[-1]
        expected.append(
            (
                setting_id,
                *params,
                False,
                *weights,
                np.mean((add_intercept(x) @ weights - y) ** 2),
            )
        )
    expected.append((5, 100, 1.2, True, *[None] * 5))
    assert_rows_equal(estimators.linear_gd_step_sweep(spark, any_tables), expected)


def test_resumed_training_matches_uninterrupted_training(spark, any_tables):
    x, y, _ = brute_force.examples(any_tables, "outcome")
    expected = [
        (step, *coefficients, brute_force.log_loss(add_intercept(x) @ coefficients, y))
        for step, coefficients in enumerate(descent_path(x, y, 20, 0.75, sigmoid))
    ]
    assert_rows_equal(estimators.logistic_gd_resume(spark, any_tables), expected)


def test_resume_is_idempotent_and_rejects_changed_params(spark, tmp_path):
    df = _create_training_df(spark, [[0.0], [1.0]], [0.0, 1.0])
    estimator = LinearDescent(maxIter=7)
    checkpoints = VersionedTable(spark, str(tmp_path))
    first_model = training.fit_with_checkpoints(
        estimator, df, checkpoints, save_every=3
    )
    assert (
        training.fit_with_checkpoints(estimator, df, checkpoints).weights
        == first_model.weights
    )
    assert_rows_equal(checkpoints.read().select("step"), [(step,) for step in range(8)])
    with pytest.raises(ValueError, match="was trained with"):
        training.fit_with_checkpoints(estimator.setStepSize(0.5), df, checkpoints)


def test_cross_validation(spark, any_tables):
    x, y, _ = brute_force.examples(any_tables, "outcome")
    expected = []
    for fold in range(5):
        test_mask = brute_force.folds(len(y)) == fold
        coefficients = descent_path(x[~test_mask], y[~test_mask], 20, 0.75, sigmoid)[-1]
        scored = (add_intercept(x[test_mask]) * coefficients).sum(axis=1), y[test_mask]
        expected.append(
            (
                fold,
                int(test_mask.sum()),
                brute_force.log_loss(*scored),
                brute_force.auc(*scored),
            )
        )
    assert_rows_equal(
        estimators.logistic_gd_cross_validate(spark, any_tables), expected
    )


def test_fit_to_convergence(spark, any_tables):
    x, y, _ = brute_force.examples(any_tables, "soft_label")
    optimum = brute_force.penalised_minimiser(x, y, penalty=0)
    fit_df = estimators.logistic_fit_to_convergence(spark, any_tables).drop(
        "n_iterations"
    )
    assert_rows_equal(
        fit_df,
        [(len(y), *optimum, brute_force.log_loss(add_intercept(x) @ optimum, y))],
        1e-7,
    )


def test_non_convergence_raises(spark):
    df = _create_training_df(spark, [[0.0], [1.0], [3.0]], [0.1, 0.7, 0.8])
    with pytest.raises(DivergenceError):
        training.fit_to_convergence(LogisticDescent(), df, max_iter=1)


def test_standardised_fit(spark, any_tables):
    x, y, *_ = brute_force.load_specimens(any_tables)
    means = x.mean(axis=0)
    stddevs = x.std(axis=0, ddof=1)
    *scaled_weights, bias = descent_path((x - means) / stddevs, y, 1500, 0.05)[-1]
    weights = scaled_weights / stddevs
    expected = [
        *zip(CONCRETE_FEATURES, scaled_weights, weights),
        ("bias", bias, bias - weights @ means),
    ]
    assert_rows_equal(strength.linear_gd_scaled_strength(spark, any_tables), expected)


def test_standardised_fit_gives_constant_feature_zero_weight(spark):
    df = spark.range(30).selectExpr(
        "0.1D AS constant", "id AS x", "2 * id + 3 AS label"
    )
    model = training.fit_standardised(LinearDescent(), df, ["constant", "x"]).original
    assert [*model.weights, model.bias] == pytest.approx([0, 2, 3])


def test_wide_linear_fit(spark, any_tables):
    rows = read_rows(any_tables, "embeddings")
    rows = [
        r
        for r in rows
        if brute_force.is_valid(r["embedding"], 64) and r["label"] is not None
    ]
    x = [row["embedding"] for row in rows]
    y = np.array([row["label"] == 0 for row in rows])
    expected = enumerate(descent_path(x, y, 1500, 0.05)[-1])
    assert_rows_equal(embeddings.wide_linear_gd_fit(spark, any_tables), expected)


@pytest.mark.parametrize("width", [1, 2, 4])
def test_grid_loss_matches_exact_loss(spark, passes, width):
    rng = np.random.default_rng(width)
    x = rng.uniform(2, 3, size=(500, width))
    x[:, 3:] = 5.0
    labels = [col("label"), when(col("label") < 0.3, 1.0)]
    with packed(
        Examples(
            _create_training_df(spark, x, rng.random(500)), "features", labels, width
        )
    ) as blocks:
        grid_loss = losses.LogLoss(blocks)
        exact_loss = losses.LogLoss(blocks, max_grid_nodes=1)
        for scale in (0.0, 1.0, 1.3, 3.0, 7.0):
            coefficients = scale * rng.choice([-1.0, 1.0], size=(2, width + 1))
            coefficients[:, -1] = -coefficients[:, :-1] @ x.mean(axis=0)
            for actual, expected in zip(
                grid_loss(coefficients), exact_loss(coefficients)
            ):
                np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert len(passes) == 5 + 2


def test_unpersisted_blocks_are_recomputed(planted):
    df = planted.select(array("x1", "x2").alias("features"), "share")
    with packed(Examples(df, "features", [col("share")], 2)) as blocks:
        loss = losses.LogLoss(blocks, max_grid_nodes=1)
        _, expected = loss(np.ones((1, 3)))
        for (
            cached_rdd
        ) in df.sparkSession.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        np.testing.assert_array_equal(loss(np.ones((1, 3)))[1], expected)


@pytest.mark.parametrize(
    ("method", "used", "most"), [("auto", "grid", 3), ("rows", "rows", 32)]
)
def test_outlier_does_not_add_a_pass_per_iteration(spark, method, used, most):
    rng = np.random.default_rng(0)
    x = np.vstack([rng.random((4000, 3)), [100, 100, 100]])
    y = rng.random(4001)
    model = LogisticDescent(maxIter=30, method=method).fit(
        _create_training_df(spark, x, y)
    )
    expected = descent_path(x, y, 30, 0.75, sigmoid)[-1]
    assert [*model.weights, model.bias] == pytest.approx(expected, abs=1e-11)
    assert model.summary.method == used and most - 1 <= model.summary.n_passes <= most


def test_falls_back_to_rows_method_when_weights_are_too_large_for_grid(spark, passes):
    rng = np.random.default_rng(0)
    x, y = rng.random((50, 3)), rng.random(50)
    x[0] = [1e4, -1e4, 1e4]
    model = LogisticDescent(maxIter=4).fit(_create_training_df(spark, x, y))
    expected = descent_path(x, y, 4, 0.75, sigmoid)[-1]
    assert [*model.weights, model.bias] == pytest.approx(expected, rel=1e-9)
    assert len(passes) == 5 and model.summary.method == "rows"


@pytest.mark.parametrize("width", [2, 20, 2000])
@pytest.mark.parametrize(
    ("kind", "link"), [(LinearDescent, np.array), (LogisticDescent, sigmoid)]
)
def test_supports_mixed_sparse_and_dense_vectors(spark, kind, link, width):
    rng = np.random.default_rng(0)
    x = rng.random((12, width)) * (rng.random((12, width)) < 1.2 / width)
    y = rng.random(12)
    vectors = [
        Vectors.sparse(width, {i: v for i, v in enumerate(row) if v}) for row in x
    ]
    vectors[::3] = map(Vectors.dense, x[::3])
    invalid_rows = [
        (None, 1.0),
        (Vectors.dense([1.0]), 0.5),
        (Vectors.sparse(width, {0: math.nan}), 0.0),
    ]
    df = spark.createDataFrame(
        [*zip(vectors, y.tolist()), *invalid_rows], ["features", "label"]
    )
    model = kind(maxIter=3, stepSize=0.1, handleInvalid="skip").fit(df)
    expected = descent_path(x, y, 3, 0.1, link)[-1]
    assert model.summary.tally == (12, 3)
    assert [*model.weights, model.bias] == pytest.approx(expected)
    assert_rows_equal(
        model.transform(df).select("label", "prediction"),
        [
            *zip(y, link(add_intercept(x) @ expected)),
            *((label, None) for _, label in invalid_rows),
        ],
    )


@pytest.mark.parametrize("kind", [LinearDescent, LogisticDescent])
def test_invalid_input_raises_descriptive_errors(spark, kind):
    df = _create_training_df(spark, [[1.0], [math.nan], [2.0]], [1.0, 1.0, None])
    with pytest.raises(TypeError, match="numeric vectors"):
        kind(featuresCol="label").fit(df)
    with pytest.raises(ValueError, match="2 rows have an invalid vector or label"):
        kind().fit(df)
    for unusable_df in (df.filter("label IS NULL"), df.limit(0)):
        with pytest.raises(ValueError, match="no usable rows"):
            kind(handleInvalid="skip", numFeatures=1).fit(unusable_df)


def test_divergence_raises(spark):
    with pytest.raises(DivergenceError):
        LinearDescent(stepSize=10.0).fit(
            _create_training_df(spark, [[1.0], [5.0]], [1.0, 2.0])
        )


@pytest.mark.parametrize("width", [1, 100])
def test_transform_and_sql_function_agree_on_extreme_values(spark, width):
    model = LogisticDescentModel([1.0] * width, 0.0)
    model.register(spark, "risk")
    x = [
        [1e300] * width,
        [-1e300] * width,
        [0.0] * width,
        [math.inf] * width,
        [None] * width,
        None,
    ]
    scored_df = model.transform(
        _create_training_df(spark, x, [1.0, 0.0, 0.5, None, None, None])
    )
    rows = scored_df.selectExpr("label", "prediction", "risk(features)").collect()
    assert all(
        expected == df_score == sql_score for expected, df_score, sql_score in rows
    )


def test_copy_applies_param_overrides_and_preserves_weights():
    model = LinearDescentModel([1.0, 2.0], 3.0).setFeaturesCol("x")
    copy = model.copy({model.predictionCol: "guess"})
    assert (copy.weights, copy.bias, copy.getPredictionCol()) == (
        (1.0, 2.0),
        3.0,
        "guess",
    )
    assert (model.getPredictionCol(), copy.getFeaturesCol()) == ("prediction", "x")


def test_load_rejects_mismatched_model_class(spark, tmp_path):
    LinearDescentModel([1.0], 0.0).save(str(tmp_path / "linear"))
    with pytest.raises(TypeError, match="LinearDescentModel"):
        LogisticDescentModel.load(str(tmp_path / "linear"))
