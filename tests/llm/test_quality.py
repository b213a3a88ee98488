"""Tests for the ordinal classifier: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyfit.llm import queries
from tallyfit.llm.quality import fit_ordinal, ordinal_loss
from tallyfit.llm.rows import bounded_sample, read_table
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows_equal

GRADE_MARKERS = ("dreadful", "weak", "fair", "superb")


def _create_ratings_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (100 + i, f"{generate_text(i, 40)} {GRADE_MARKERS[i % 4]}") for i in range(160)
    ]
    ratings = [(100 + i, i % 4) for i in range(160)]
    edge_case_ratings = [
        (None, 1),
        (1, 3),
        (5, None),
        (6, 9),
        (7, 2),
        (7, 1),
        (999, 0),
        ratings[0],
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_DOCUMENTS])
    return fit_ordinal(
        docs_df, _create_ratings_df(spark, ratings + edge_case_ratings), n_grades=4
    )


def test_loss_and_gradients_match_numerical_reference():
    rng = np.random.default_rng(0)
    grades = rng.integers(4, size=12)
    sample_weights = rng.random(12)

    def reference_loss(params):
        tail_probs = 1 / (
            1 + np.exp(np.r_[-np.inf, params[12:], np.inf] - params[:12, None])
        )
        return -sample_weights @ np.log(-np.diff(tail_probs)[np.arange(12), grades])

    params = np.append(rng.normal(size=12), [-1.0, 0.2, 1.5])
    loss, *gradients = ordinal_loss(params[:12], grades, params[12:], sample_weights)
    finite_diffs = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in np.eye(15) * 1e-6
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradients) == pytest.approx(finite_diffs, abs=1e-6)


def test_single_score_orders_all_grades(spark, model):
    texts = [
        f"{generate_text('new', 40)} {marker.upper()}." for marker in GRADE_MARKERS
    ]
    predictions = sorted(model.rate(documents(spark, texts), min_grade=2).collect())
    assert (np.diff(model.thresholds) > 0).all()
    assert [round(row.expected_grade) for row in predictions] == [0, 1, 2, 3]
    assert [row.keep for row in predictions] == [False, False, True, True]


def test_keeps_long_text_with_few_low_grade_words(spark, model):
    text = " ".join(f"{generate_text(i, 200)} superb" for i in range(50))
    assert (
        model.select(documents(spark, [f"{text} dreadful weak"]), min_grade=3).count()
        == 1
    )


def test_rates_full_text_and_preserves_columns_of_edge_case_documents(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *[(None, LONG_TEXT + " superb" * 600)] * 2]
    )
    predictions = model.rate(docs_df, min_grade=3).collect()
    assert [tuple(row)[-2:] for row in predictions[:3]] == [(0.0, 0.0)] * 3
    assert [row.keep for row in predictions] == [False] * len(EDGE_CASE_DOCUMENTS) + [
        True
    ] * 2
    assert {row.score for row in predictions} == {"own score"}
    assert_rows_equal(
        model.select(docs_df, min_grade=3), map(tuple, docs_df.collect()[-2:])
    )
    assert model.rate(documents(spark, []), min_grade=1).collect() == []


@pytest.mark.parametrize("ratings", [[], [(0, 2)]])
def test_keeps_all_nonempty_texts_without_negative_examples(spark, ratings):
    docs_df = documents(spark, ["some words", "other words", None])
    selected_df = fit_ordinal(
        docs_df, _create_ratings_df(spark, ratings), n_grades=3
    ).select(docs_df, min_grade=2)
    assert_rows_equal(selected_df.select("doc_id"), [(0,), (1,)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = sorted(bounded_sample(spark.range(5000), "id", 40).collect())
    assert len(sample) == 40 and sample[-1].id > 4000
    assert sample == sorted(
        bounded_sample(spark.range(5000).repartition(3), "id", 40).collect()
    )


def test_held_out_accuracy(spark, large_tables, tmp_path):
    labels_df = read_table(spark, large_tables, "labels")
    labels_df.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    predictions_df = queries.quality_grades(spark, str(tmp_path)).join(
        labels_df, "doc_id"
    )
    held_out_by_label = predictions_df.filter("doc_id % 3 = 0").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2]
        for row in held_out_by_label.agg(avg(col("keep").cast("int"))).collect()
    }
    assert keep_rates.pop((1, 0)) > 0.98 and max(keep_rates.values()) < 0.06
