"""Tests for text features, comment classifiers and word vectors."""

import pickle
import random

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from tallyfit.ml import text
from tallyfit.plans import comments
from tallyfit.sources.tables import LABELS, read_table, create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal, read_rows

COMMENT_TABLES = ("comments_train", "comments_test", "comments_test_labels")


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, "caf don a_b and 42 theory"),
        ({"stopWords": []}, "the caf don t a_b and 42 theory"),
        (
            {"wordCharacter": r"\p{L}", "stopWords": ["AND"]},
            "the café don t a b привет theory",
        ),
    ],
)
def test_tokenizer(spark, settings, expected):
    texts = [("The café don't a_b and 42 Привет theory",), (None,)]
    df = create_small_dataframe(spark, texts, "comment_text string")
    tokens = text.WordTokenizer(**settings).transform(df)
    assert [row.tokens for row in tokens.collect()] == [expected.split(), []]


def test_idf_matches_mllib(spark, tables):
    tokens = text.WordTokenizer().transform(read_table(spark, tables, "comments_train"))
    hashed = text.build_hashing_tf().transform(tokens)
    expected = IDF(inputCol="term_counts", minDocFreq=5).fit(hashed).idf
    np.testing.assert_allclose(text.BucketIdf().fit(hashed).getScalingVec(), expected)


def test_probabilities_match_exact_solution(spark, any_tables):
    exact = brute_force.exact_probabilities(any_tables)
    scores = comments.multilabel_classify(spark, any_tables).collect()
    expected = [
        (key, label, prob) for label in LABELS for key, prob in exact[label][0].items()
    ]
    assert_rows_equal([tuple(row)[:3] for row in scores], expected, tolerance=0.001)
    assert all(
        pred == (None if prob is None else prob > 0.5) for _, _, prob, pred in scores
    )


def test_prediction_statistics(spark, any_tables):
    pairs = brute_force.labelled_pairs(any_tables)
    expected = []
    for label, (probability, y) in brute_force.exact_probabilities(any_tables).items():
        preds = [int(probability[row["id"]] > 0.5) for row in pairs] if len(y) else []
        stats = (
            (np.mean(preds), np.std(preds, ddof=1), min(preds), max(preds))
            if preds
            else ()
        )
        expected.append((label, len(pairs), *(stats or [None] * 4)))
    assert_rows_equal(comments.prediction_describe(spark, any_tables), expected)


def test_bucket_sweep(spark, awkward_tables):
    expected = [
        (
            n_buckets,
            label,
            len(brute_force.tfidf(awkward_tables, n_buckets)[2]),
            n_test,
            auc,
        )
        for n_buckets in comments.SWEPT_BUCKETS
        for label, _, n_test, _, auc in brute_force.exact_quality(
            awkward_tables, n_buckets
        )
    ]
    assert_rows_equal(
        comments.tfidf_bucket_sweep(spark, awkward_tables), expected, tolerance=0.005
    )


def test_gradient_descent_on_sparse_features(spark, any_tables):
    x, _, buckets = brute_force.tfidf(any_tables, 1000)
    labels = np.array([row["toxic"] for row in read_rows(any_tables, "comments_train")])
    is_valid = (labels == "0") | (labels == "1")
    weight_history = brute_force.descent_path(
        x[is_valid], labels[is_valid] == "1", 20, 0.75, brute_force.sigmoid
    )
    expected = np.zeros(1001)
    expected[[*buckets, 1000]] = weight_history[-1]
    assert_rows_equal(
        comments.tfidf_logistic_gd(spark, any_tables), enumerate(expected)
    )


@pytest.mark.parametrize(
    "query",
    [
        comments.multilabel_classify,
        comments.word2vec_fit,
        comments.word2vec_embed,
        comments.word2vec_neighbours,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_comment_embedding_is_mean_over_all_tokens(spark, any_tables):
    words = comments.word2vec_fit(spark, any_tables, seed=3).collect()
    word_counts = {
        word: n for word, n in brute_force.word_counts(any_tables).items() if n >= 5
    }
    assert {row.word: row.n_uses for row in words} == word_counts
    vectors = {row.word: np.array(row.vector) for row in words}
    assert all(
        len(v) == 200 and np.isfinite(v).all() and v.any() for v in vectors.values()
    )

    expected = []
    for row in read_rows(any_tables, "comments_test"):
        tokens = brute_force.tokens(row["comment_text"])
        in_vocab_vectors = [vectors[token] for token in tokens if token in vectors]
        mean = sum(in_vocab_vectors, np.zeros(200)) / max(len(tokens), 1)
        expected.append((row["id"], len(tokens), len(in_vocab_vectors), mean.tolist()))
    assert_rows_equal(comments.word2vec_embed(spark, any_tables, seed=3), expected)


def test_nearest_neighbours_match_brute_force_cosine_similarity(spark, tables):
    words = comments.word2vec_fit(spark, tables).collect()
    word_index = {row.word: i for i, row in enumerate(words)}
    unit_vectors = np.array([row.vector / np.linalg.norm(row.vector) for row in words])
    similarity = unit_vectors @ unit_vectors.T - 3 * np.eye(len(words))
    sorted_similarity = -np.sort(-similarity)
    actual = comments.word2vec_neighbours(spark, tables).collect()
    assert (
        len({(row.word, row.neighbour) for row in actual})
        == len(actual)
        == 10 * len(words)
    )
    for word, rank, neighbour, score in actual:
        assert abs(score - similarity[word_index[word], word_index[neighbour]]) < 1e-5
        assert abs(score - sorted_similarity[word_index[word], rank - 1]) < 1e-5


@pytest.fixture(scope="module")
def topics(spark):
    """Return synthetic texts, each sampled from the ten-word vocabulary of one of four topics."""
    rng = random.Random(0)
    lengths = [12] * 800 + [0, 1, 2500]
    topic_words = [[f"{topic}{number}" for number in range(10)] for topic in "abcd"]
    texts = [
        rng.choices(topic_words[i % 4], k=length) for i, length in enumerate(lengths)
    ]
    return create_small_dataframe(
        spark, enumerate([*texts, ["rare"], None]), "id int, tokens array<string>"
    )
