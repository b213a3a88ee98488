"""Tests for I-Match fingerprints against their underlying term sets."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyfit.llm.fingerprints import IMatch, fingerprint_similarity
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_rows_equal, physical_plan, sum_shuffle_metric

IMATCH = IMatch(min_idf=1, max_idf=4)
TEXTS = [generate_text(i, 300) for i in range(80)]


def _extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return IMATCH.lexicon(documents(spark, TEXTS))


def _compute_similarity(spark, pairs):
    pairs_df = create_small_dataframe(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    ]


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freq = Counter(term for text in TEXTS for term in _extract_terms(text))
    idf = {term: math.log(len(TEXTS) / n) for term, n in doc_freq.items()}
    assert_rows_equal(
        lexicon, [(term, value) for term, value in idf.items() if 1 <= value <= 4]
    )


def test_fingerprint_depends_only_on_lexicon_term_set(spark, lexicon):
    words = TEXTS[0].split()
    texts = [
        TEXTS[0],
        ", ".join([*words[::-1], *words, "ba", "unheard"]).upper(),
        replace_words(TEXTS[0], 1, 10),
        " ".join(words[:150] + TEXTS[1].split()[:150]),
        TEXTS[2],
    ]
    fingerprints_df = IMATCH.fingerprints(documents(spark, texts), lexicon)
    assert not re.search("Python|Arrow|Pandas", physical_plan(fingerprints_df))
    original, *others = (row.fingerprint for row in sorted(fingerprints_df.collect()))
    identical, near_dup, half_overlap, unrelated = _compute_similarity(
        spark, [(original, other) for other in others]
    )
    assert (
        others[0] == original
        and 1 == identical > near_dup > 0.5 > half_overlap > unrelated
    )


def test_edge_case_fingerprints_match_with_and_without_broadcast(spark, lexicon):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (8, generate_text(7, 30))])
    fingerprints = dict(IMATCH.fingerprints(docs_df, lexicon).collect())
    assert fingerprints == dict(
        IMatch(broadcast_bytes=0).fingerprints(docs_df, lexicon).collect()
    )
    assert fingerprints.keys() == {8, *(row[0] for row in EDGE_CASE_DOCUMENTS)}
    pairs = [
        (fingerprints[a], fingerprints[b])
        for a, b in [(1, 2), (7, 8), (4, 4), (2, 5), (5, None)]
    ]
    assert _compute_similarity(spark, [*pairs, (fingerprints[1], None)]) == [
        1,
        1,
        1,
        0,
        0,
        None,
    ]


def test_shuffle_size_is_under_four_bytes_per_term(spark, lexicon):
    terms = [row.term for row in lexicon.collect()]
    fingerprints_df = IMATCH.fingerprints(
        documents(spark, [" ".join(terms)] * 5), lexicon
    )
    assert 0 < sum_shuffle_metric(fingerprints_df, "dataSize") < 4 * 5 * len(terms)


def test_fingerprints_match_when_lexicon_exceeds_smallint_range(
    spark, lexicon, monkeypatch
):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (7, TEXTS[0]), (None, TEXTS[1])])
    expected = IMATCH.fingerprints(docs_df, lexicon).collect()
    monkeypatch.setattr("tallyfit.llm.fingerprints._SMALLINTS", range(10))
    assert_rows_equal(IMATCH.fingerprints(docs_df, lexicon), map(tuple, expected))


def test_preserves_passthrough_columns_for_every_row(spark, lexicon):
    rows = [*EDGE_CASE_DOCUMENTS, (7, TEXTS[0], None), (None, None, None)]
    docs_df = documents(spark, rows)
    fingerprints = dict(IMATCH.fingerprints(docs_df, lexicon).collect())
    result_df = IMATCH.fingerprints(docs_df, lexicon, carry=["source", "term"])
    assert_rows_equal(
        result_df,
        [
            (doc_id, source, "own term", fingerprints[doc_id])
            for doc_id, _, source in rows
        ],
    )


def test_join_on_doc_id_does_not_reshuffle_fingerprints(spark, lexicon):
    docs_df = documents(spark, TEXTS)
    joined_df = IMATCH.fingerprints(docs_df, lexicon, carry=["source"]).join(
        docs_df.hint("merge"), "doc_id"
    )
    assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = documents(spark, [])
    assert IMATCH.fingerprints(docs_df, IMATCH.lexicon(docs_df)).collect() == []
