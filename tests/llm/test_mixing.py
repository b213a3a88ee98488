"""Tests for apportionment against sequential seat allocation, and source mixes against targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tallyfit.llm import queries
from tallyfit.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    apportion_sainte_lague,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, tokenize
from tests.support import assert_rows_equal, read_rows


def _redistribute_shares(weights, caps, total):
    shares, unallocated = {}, {i for i, weight in enumerate(weights) if weight}
    while unallocated:
        scale = (total - sum(shares.values())) / sum(weights[i] for i in unallocated)
        over_cap = {i for i in unallocated if scale * weights[i] > caps[i]}
        shares |= {i: min(scale * weights[i], caps[i]) for i in over_cap or unallocated}
        unallocated -= shares.keys()
    return [shares.get(i, 0) for i in range(len(weights))]


@pytest.mark.parametrize("seed", range(5))
def test_allocates_seats_by_highest_quotient(seed):
    rng = random.Random(seed)
    weights = rng.choices([0, 1, 2, 4, 8], k=6)
    caps = rng.choices([0, 3, 20, 50], k=6)
    seats = [0] * 6
    for n_seats in range(90):
        assert (
            apportion_sainte_lague(
                np.array(weights, float), np.array(caps), n_seats
            ).tolist()
            == seats
        )
        shares = allocate_capped_shares(
            np.array(weights, float), np.array(caps), n_seats
        )
        assert shares == pytest.approx(_redistribute_shares(weights, caps, n_seats))
        if eligible := [i for i in range(6) if weights[i] and seats[i] < caps[i]]:
            seats[
                max(eligible, key=lambda i: Fraction(weights[i], 2 * seats[i] + 1))
            ] += 1


def test_standard_mix_matches_targets_within_tolerance(spark, tables):
    docs = read_rows(tables, "documents")
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(tokenize(doc["text"]))
    sources = sorted(source_sizes)
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    caps = [2 * source_sizes[x] for x in sources]
    targets = dict(
        zip(sources, _redistribute_shares(weights, caps, 1.5 * source_sizes.total()))
    )

    rows = queries.source_mix(spark, tables).collect()
    sampled_words = Counter()
    expected = [
        (
            doc["doc_id"],
            len(tokenize(doc["text"])),
            source_sizes[doc["source"]],
            targets[doc["source"]],
        )
        for doc in docs
    ]
    assert_rows_equal(
        [tuple(row)[:4] for row in rows],
        [(*row[:3], float(row[3])) for row in expected],
    )
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.005)


def test_shards_match_weights_and_sampling_depends_only_on_seed(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 100), "abc"[i % 3]) for i in range(120)]
    )

    def build_mix(df, seed):
        return mix_sources(
            df, {"a": 3, "b": 1}, total_share=0.1, shard_words=400, seed=seed
        )

    mix = build_mix(docs_df, seed=1)
    assert_rows_equal(
        mix.quotas,
        [(shard, *x) for shard in range(3) for x in (("a", 300), ("b", 100))],
    )
    pieces = sorted(mix.pieces.collect())
    assert pieces == sorted(build_mix(docs_df.repartition(7), seed=1).pieces.collect())
    assert pieces != sorted(build_mix(docs_df, seed=2).pieces.collect())


def test_pieces_reconstruct_edge_case_documents(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = mix_sources(
        docs_df, lambda sources: dict.fromkeys(sources, 1), 9, 2, shard_words=50_000
    )
    reconstructed = defaultdict(list)
    for row in mix.texts(docs_df).orderBy("first_word").collect():
        assert len(tokenize(row.text)) == row.n_words and row.piece == "own piece"
        reconstructed[row.doc_id, row.epoch] += tokenize(row.text)
    words_by_doc = {
        doc_id: tokenize(text)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
        if doc_id is not None
    }
    assert reconstructed == {
        (doc_id, epoch): x
        for doc_id, x in words_by_doc.items()
        for epoch in (0, 1)
        if x
    }
    usage_df = mix.usage().select("doc_id", "size", "taken")
    assert_rows_equal(
        usage_df, [(doc_id, len(x), 2 * len(x)) for doc_id, x in words_by_doc.items()]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_zero_usage(spark, texts):
    usage_df = queries.build_standard_mix(documents(spark, texts)).usage()
    assert_rows_equal(usage_df, [(i, "web", 0, 0, 0.0, 0) for i in range(len(texts))])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, ["a"]), {"web": -1})
