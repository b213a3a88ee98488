"""Tests for benchmark decontamination. All questions and people are fictional."""

import re

import pytest

from tallyfit.llm import queries
from tallyfit.llm.decontamination import TemplateMatcher
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows_equal, read_rows

TEMPLATE = (
    "{0} walks {2} {4} to the lake and {1} rides {3} {4} to the same lake. "
    "How much further than {5} does {1} travel, if both go {2} {4} more?"
)
QUESTION = TEMPLATE.format("Mira", "Tobin", 3, 12.5, "miles", "Mira")
SHORT_QUESTION = "Which river runs through Vellamo?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, "Same twice"),
    (4, None),
    (None, ""),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_flags_copies_and_consistent_variants_without_false_positives(spark, benchmark):
    variant = TEMPLATE.format("Oskar", "Lene", "seven", "1,040", "km", "Oskar")
    second_variant = TEMPLATE.format("Ana", "Bo", 1, 2, "feet", "Ana")
    cases = {
        QUESTION: [(1, 0)],
        QUESTION.upper().replace(" ", "!!\n"): [(1, 0)],
        QUESTION.lower(): [(1, 0)],
        QUESTION.replace("same lake", "very same lake"): [(1, 0)],
        QUESTION[:80]: [(1, 0)],
        variant: [(1, 10)],
        f"{variant} {second_variant}": [(1, 10), (1, 10)],
        SHORT_QUESTION.replace("Vellamo", "Dorrin"): [(2, 1)],
        TEMPLATE.format("Oskar", "Lene", 7, 9, "km", "Pia"): [],
        TEMPLATE.format("Oskar", "Oskar", 7, 9, "km", "Oskar"): [],
        QUESTION[:45]: [],
        "Mira Tobin 3 12.5 miles " * 9: [],
    }
    texts = [
        f"{generate_text(i, 40)} {passage} {generate_text(-i, 40)}"
        for i, passage in enumerate(cases)
    ]
    leaks = (
        TemplateMatcher()
        .matches(documents(spark, texts), benchmark)
        .filter("is_leak")
        .collect()
    )
    expected = [
        (i, *leak)
        for i, expected_leaks in enumerate(cases.values())
        for leak in expected_leaks
    ]
    assert_rows_equal(
        [(leak.doc_id, leak.item_id, leak.n_changed) for leak in leaks], expected
    )
    (leak,) = (leak for leak in leaks if leak.doc_id == 5)
    assert texts[5][leak.start : leak.end] == variant[:-1] and leak.coverage == 1


def test_keeps_edge_case_documents_and_drops_those_with_trailing_leak(spark, benchmark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, *[(9, f"{LONG_TEXT} {QUESTION}")] * 2]
    )
    clean_df = TemplateMatcher().decontaminate(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df, map(tuple, docs_df.filter("doc_id != 9").collect()))
    report_df = (
        TemplateMatcher()
        .report(docs_df, benchmark)
        .select("doc_id", "contaminated", "item_id")
    )
    expected_clean = [
        (row[0], False, None) for row in EDGE_CASE_DOCUMENTS if row[0] is not None
    ]
    assert_rows_equal(report_df, [*expected_clean, *[(9, True, 1)] * 2])


def test_handles_empty_inputs(spark, benchmark):
    assert TemplateMatcher().report(documents(spark, []), benchmark).collect() == []
    docs_df = documents(spark, [QUESTION])
    assert TemplateMatcher().decontaminate(docs_df, benchmark.limit(0)).count() == 1


def test_corpus_contamination_matches_ngram_overlap(spark, large_tables):
    def extract_ngrams(text):
        terms = re.findall(r"\w+", text.casefold())
        return set(zip(*(terms[offset:] for offset in range(13))))

    item_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(large_tables, "benchmark"))
    )
    docs = read_rows(large_tables, "documents")
    expected = [
        (doc["doc_id"], not item_ngrams.isdisjoint(extract_ngrams(doc["text"])))
        for doc in docs
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 100
    report_df = queries.benchmark_leaks(spark, large_tables)
    assert_rows_equal(report_df.select("doc_id", "contaminated"), expected)
