"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import minhash, queries
from tallyfit.llm.near_duplicates import MinHash
from tallyfit.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
    tokenize,
)
from tests.support import assert_matches_sql, assert_rows_equal


def _shingles(text, width):
    words = tokenize(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _groups(rows, width, is_candidate_pair=lambda left_id, right_id: True):
    shingle_sets = [
        (doc_id, _shingles(text, width))
        for doc_id, text, *_ in rows
        if doc_id is not None
    ]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(shingle_sets, 2):
        if (
            a
            and 100 * len(a & b) >= 80 * len(a | b)
            and is_candidate_pair(left_id, right_id)
        ):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("n_words", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity_at_any_sparsity(n_words):
    match_rates = []
    probes = minhash.build_probe_orders(512, seed=0)
    for trial in range(30):
        words = [f"{trial}w{n}" for n in range(n_words)]
        texts = pa.array([" ".join(words), " ".join(words[: n_words * 4 // 5]), None])
        full_sig, subset_sig, empty_sig = minhash.compute_signatures(
            minhash.build_shingle_sets(texts, 1), probes
        )
        assert full_sig.all() and not empty_sig.any()
        match_rates.append((full_sig == subset_sig).mean())
    assert (
        np.mean(match_rates) == pytest.approx(0.8, abs=0.015)
        and np.std(match_rates) < 0.045
    )


def test_corpus_groups_match_all_pairs_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, tables), NEAR_DUPLICATE_GROUPS, tables
    )


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(200)]
    chain = [(100 - i, " ".join(words[10 * i : 10 * i + 94])) for i in range(6)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *chain,
        (200, " ".join(words[61:155])),
        (201, LONG_TEXT[9000:]),
    ]
    rows += [(202, LONG_TEXT[:500_000])]
    expected = _groups(rows, 5)
    docs_df = documents(spark, rows)
    assert {(100, 90, 95, False), (200, 90, 200, True), (6, 1, 5, False)} < set(
        expected
    )
    assert_rows_equal(MinHash().components(docs_df), expected)
    deduplicated_df = MinHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "rank"),
        {(x[0], "own rank") for x in expected if x[3]},
    )


def test_finds_all_matches_in_oversized_bucket_with_dissimilar_center(spark):
    """With one band of one bin, nearly all of these documents hash to the same bucket."""
    base_text = generate_text("shared", 200, vocabulary=10**6)
    variants = [replace_words(base_text, seed, 25) for seed in range(20)]
    rows = list(
        enumerate(replace_words(variants[i % 20], 100 + i, 2) for i in range(50))
    )
    rows += [
        (1000 + i, variants[5] if i % 2 else replace_words(variants[5], i, 1))
        for i in range(60)
    ]
    shingle_sets = minhash.build_shingle_sets(pa.array([text for _, text in rows]), 1)
    buckets = dict(
        zip(
            dict(rows),
            minhash.compute_signatures(shingle_sets, minhash.build_probe_orders(1, 0))[
                :, 0
            ],
        )
    )
    expected = _groups(
        rows, 1, lambda left_id, right_id: buckets[left_id] == buckets[right_id]
    )
    assert 20 <= len({row[2] for row in expected}) < 25
    deduplicator = MinHash(shingle_words=1, bands=1, band_bins=1, tile_shingles=6000)
    assert_rows_equal(deduplicator.components(documents(spark, rows)), expected)


def test_deduplicate_handles_empty_input(spark):
    assert MinHash().deduplicate(documents(spark, [])).collect() == []
