"""Tests for the Pitman-Yor model against exact distributions, reference counts and held-out texts."""

import math
import zlib
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import pitman_yor, queries
from tallyfit.llm.language_model import train_language_model
from tallyfit.llm.perplexity import LanguageModel, build_token_columns
from tallyfit.llm.pitman_yor import PitmanYor, RootCounts, Seats, Shard
from tallyfit.llm.words import mix64
from tallyfit.operators.shards import per_shard
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, tokenize
from tests.support import assert_rows_equal, configured, physical_plan, read_rows

RANDOM_HASHES = mix64(np.arange(40_000))
END_TOKEN = None


def _compute_reference_scores(train_texts, docs):
    """Return the id, token count, in-vocabulary token count and unigram score for each document id."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize(text), END_TOKEN]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_doc = {}
    for doc_id, text in docs:
        freqs_by_doc.setdefault(doc_id, []).extend(
            counts[token] for token in [*tokenize(text), END_TOKEN]
        )
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / total) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc.items()
    ]


def _table_count_probabilities(n_customers, rate, discount):
    pmf = np.zeros(n_customers + 1)
    pmf[1] = 1
    for n_seated in range(1, n_customers):
        pmf = pmf * (n_seated - discount * np.arange(len(pmf))) + np.roll(pmf, 1) * rate
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize("shape", [0.2, 1.0, 50.0])
def test_gamma_samples_match_expected_moments(shape):
    samples = pitman_yor.draw_gamma(np.array(shape), RANDOM_HASHES)
    assert [samples.mean(), samples.var()] == pytest.approx([shape, shape], rel=0.07)


@pytest.mark.parametrize("rate", [0.3, 8.0])
def test_table_counts_match_exact_distribution(rate):
    customers = np.resize([1, 2, 7, 256], len(RANDOM_HASHES))
    samples = pitman_yor.draw_table_counts(
        customers, np.full(len(RANDOM_HASHES), rate), RANDOM_HASHES, 0.8
    )
    for size in (1, 2, 7, 256):
        empirical_pmf = np.bincount(samples[customers == size], minlength=size + 1) / (
            len(RANDOM_HASHES) / 4
        )
        assert empirical_pmf == pytest.approx(
            _table_count_probabilities(size, rate, 0.8), abs=0.015
        )


@pytest.mark.parametrize("rate", [5.0, 300.0, 5000.0])
def test_table_counts_approximate_exact_moments_for_large_customer_counts(rate):
    samples = pitman_yor.draw_table_counts(
        np.full(len(RANDOM_HASHES), 600),
        np.full(len(RANDOM_HASHES), rate),
        RANDOM_HASHES,
        0.8,
    )
    pmf = _table_count_probabilities(600, rate, 0.8)
    table_counts = np.arange(601)
    assert samples.mean() == pytest.approx(pmf @ table_counts, abs=1.5)
    assert samples.var() == pytest.approx(
        pmf @ (table_counts - pmf @ table_counts) ** 2, rel=0.15
    )


def test_sampler_matches_exact_posterior_predictive():
    """Use a corpus small enough to enumerate every Chinese restaurant process seating arrangement."""
    texts = ["a a a a a b", "a b", "b a a"]
    model = PitmanYor(discount=0.5, strength=1, chains=3000)
    sequences = [["start", *text.split(), END_TOKEN] for text in texts]
    bigram_counts = Counter(
        bigram for tokens in sequences for bigram in zip(tokens, tokens[1:])
    )

    @cache
    def stirling(c, t):
        return (
            float(c == t)
            if t in (0, c)
            else (stirling(c - 1, t - 1) + (c - 1 - t / 2) * stirling(c - 1, t))
        )

    def compute_seating_weight(word_counts):
        customers, tables = map(sum, zip(*word_counts))
        new_table_factor = math.prod(1 + n / 2 for n in range(tables)) / math.factorial(
            customers
        )
        return new_table_factor * math.prod(stirling(*counts) for counts in word_counts)

    def predict(word_counts, parent_prob):
        (customers, tables), (c, t) = (
            map(sum, zip(*word_counts.values())),
            word_counts["a"],
        )
        return (c - t / 2 + (1 + tables / 2) * parent_prob) / (1 + customers)

    weights, predictions = [], []
    for tables in product(*(range(1, n + 1) for n in bigram_counts.values())):
        counts_by_context, root_customers = {
            context: {} for context, _ in bigram_counts
        }, Counter()
        for (context, word), t in zip(bigram_counts, tables):
            counts_by_context[context][word] = bigram_counts[context, word], t
            root_customers[word] += t
        for root_tables in product(*(range(1, n + 1) for n in root_customers.values())):
            root_counts = dict(
                zip(root_customers, zip(root_customers.values(), root_tables))
            )
            seating_weights = (
                compute_seating_weight(list(counts.values()))
                for counts in (root_counts, *counts_by_context.values())
            )
            weights.append(math.prod(seating_weights) / 4 ** sum(root_tables))
            predictions.append(
                predict(counts_by_context["a"], predict(root_counts, 1 / 4))
            )

    columns, _ = build_token_columns(pa.array(texts), 2)
    shard = Shard(model, *np.unique(columns, axis=1, return_counts=True)).seat(None)
    root = None
    for sweep in range(model.sweeps + 1):
        totals = shard.totals()
        unigram_counts = Seats(totals.customers[:, :3], totals.tables[:, :3])
        unigram_counts.tables[:] = model.root_tables(
            shard.keys[:3], unigram_counts.customers, root, sweep
        )
        root = RootCounts(
            3,
            14,
            Seats(*(counts.sum(axis=1, keepdims=True) for counts in unigram_counts)),
        )
        if sweep < model.sweeps:
            shard.reseat(totals, root, sweep)
    (word, bigram), (context,) = pitman_yor.compute_ngram_keys([columns[0][:1]] * 2)
    keys, _, gains = shard.gains(totals, root)
    unigram_prob = model.predictive(totals, root.seats, root.base)[
        :, shard.keys == word
    ].mean()
    backoff_prob = (
        model.back_off(totals)[:, shard.keys == context].mean() * unigram_prob
    )
    exact_prob = np.average(predictions, weights=weights)
    assert backoff_prob * 10 ** gains[keys == bigram][0] == pytest.approx(
        exact_prob, rel=0.01
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tables):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(tables, "documents")]
    train_docs = {
        doc_id: text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 10
    }
    rows = queries.language_model_scores(spark, tables).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_rows_equal(
        unigram_scores, _compute_reference_scores(train_docs.values(), docs)
    )
    n_tokens = sum(len(tokenize(text)) + 1 for text in train_docs.values())
    assert all(
        (row.held_out, row.train_tokens) == (row.doc_id not in train_docs, n_tokens)
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_sharded_scores_match_interpolated_counts_for_unique_trigrams(spark, tmp_path):
    """No word repeats, so each customer has its own table and the scores are deterministic."""
    config = PitmanYor(order=3, discount=0.5, strength=2, chains=2, sweeps=1)
    model = train_language_model(
        documents(spark, ["a b c d e f g"]), config, shard_bytes=5
    )
    model.save(f"{tmp_path}/model")
    backoff_weight = 2.5 / 3
    unknown_prob = (2 + 0.5 * 8) / 10 / 9
    unigram_prob = 0.5 / 10 + unknown_prob
    bigram_prob = 0.5 / 3 + backoff_weight * unigram_prob
    trigram_prob = 0.5 / 3 + backoff_weight * bigram_prob
    probabilities = {
        "a b c d e f g": trigram_prob**8,
        "A b": trigram_prob**2 * backoff_weight**2 * unigram_prob,
        "f g": backoff_weight**2 * unigram_prob * bigram_prob * trigram_prob,
        "new": backoff_weight**2 * unknown_prob * unigram_prob,
        "": backoff_weight**2 * unigram_prob,
    }
    scores_df = LanguageModel.load(spark, f"{tmp_path}/model").score(
        documents(spark, probabilities)
    )
    expected = enumerate(map(math.log10, probabilities.values()))
    assert_rows_equal(scores_df.select("doc_id", "score"), expected, tolerance=1e-6)


def test_edge_case_scores_are_independent_of_sharding(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, generate_text(i % 4, 50), "web") for i in range(12)),
    ]
    docs_df = documents(spark, rows)
    config = PitmanYor(order=3, sweeps=1)
    baseline = train_language_model(docs_df, config).score(docs_df).collect()
    docs_with_id = [row[:2] for row in rows if row[0] is not None]
    assert_rows_equal(
        [tuple(row)[:4] for row in baseline],
        _compute_reference_scores([row[1] for row in rows], docs_with_id),
    )
    sharded_model = train_language_model(
        docs_df.repartition(3), config, shard_bytes=400_000
    )
    assert_rows_equal(sharded_model.score(docs_df), map(tuple, baseline))


def test_shard_lookup_of_rare_keys_matches_broadcast_scores(spark, monkeypatch):
    docs_df = documents(spark, [generate_text(i, 80) for i in range(30)])
    train_df = docs_df.filter("doc_id < 8")
    config = PitmanYor(sweeps=1)
    broadcast_scores = train_language_model(train_df, config).score(docs_df).collect()
    monkeypatch.setattr("tallyfit.llm.perplexity._FREQUENT_ONE_IN", 50)
    model = train_language_model(train_df, config, shard_bytes=1000)
    assert model.n_shards > 2 and model.weights.filter("NOT is_frequent").count()
    assert_rows_equal(model.score(docs_df), map(tuple, broadcast_scores))


def test_sweeps_shuffle_only_inter_shard_messages(spark, monkeypatch):
    shuffle_counts = []

    def per_shard_spy(*args):
        result_df = per_shard(*args)
        shuffle_counts.append(physical_plan(result_df).count("Exchange"))
        return result_df

    monkeypatch.setattr("tallyfit.llm.language_model.per_shard", per_shard_spy)
    docs_df = documents(spark, [generate_text(i, 80) for i in range(8)])
    train_language_model(docs_df, PitmanYor(sweeps=2), shard_bytes=1000)
    assert set(shuffle_counts) == {1}


def test_edge_case_scores_match_with_bucketing_disabled(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    config = PitmanYor(sweeps=1)
    bucketed_scores = (
        train_language_model(docs_df, config, shard_bytes=400_000)
        .score(docs_df)
        .collect()
    )
    with configured(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        unbucketed_model = train_language_model(docs_df, config, shard_bytes=400_000)
    assert_rows_equal(unbucketed_model.score(docs_df), map(tuple, bucketed_scores))


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_language_model(documents(spark, []), PitmanYor(sweeps=1))
    assert_rows_equal(
        model.score(documents(spark, ["a b"])), [(0, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert model.score(documents(spark, [])).collect() == []
