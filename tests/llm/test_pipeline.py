"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyfit.sources.storage import materialize
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    generate_text,
    tokenize,
)

BENCHMARK_ITEM = generate_text("item", 30, vocabulary=10**6)
CLEAN_DOCS = [(100 + i, generate_text(i, 200), "abc"[i % 3]) for i in range(60)]
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(-i, 200).upper().replace(" ", "!! "), "a")
    for i in range(25)
]
# A made-up marker word is a placeholder for toxic content.
TOXIC_DOCS = [
    (300 + i, f"{generate_text(i + 500, 200)} grumblewort", "b") for i in range(25)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "c"),
    (401, replace_words(CLEAN_DOCS[1][1], 0, 2), "c"),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(900, 100)} {BENCHMARK_ITEM} {generate_text(901, 100)}", "a")
]


def _write_corpus(spark, data_dir, rows):
    labels = [(row[0], 1, 0) for row in CLEAN_DOCS] + [
        (row[0], 0, 0) for row in LOW_QUALITY_DOCS
    ]
    labels += [(row[0], 1, 1) for row in TOXIC_DOCS] + [(7, None, None), (None, 0, 1)]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": create_small_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *EDGE_CASE_DOCUMENTS[:4],
        *EDGE_CASE_DOCUMENTS[6:9],
    ]
    data_dir = _write_corpus(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_by_stage = [
        [1, 2, 3, *(row[0] for row in LOW_QUALITY_DOCS + TOXIC_DOCS)],
        [400, 401, 7, None],
        [500],
    ]
    remaining_ids = Counter(row[0] for row in rows)
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, data_dir)
        ), remaining_ids - Counter(removed_ids)
        assert docs_df.dtypes == expected_dtypes
        assert (
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
            == remaining_ids
        )

    sampled_words = Counter()
    for row in corpus_pipeline.mix(spark, docs_df, data_dir).collect():
        assert (
            row.doc_id in remaining_ids
            and row.n_chars == len(row.text)
            and row.size == "own size"
        )
        sampled_words[row.source] += len(tokenize(row.text))
    assert sampled_words.pop("books") == pytest.approx(
        1.5 * 212_030 - 24_060, rel=0.001
    )
    assert sampled_words == {"a": 8000, "b": 8000, "c": 8000, "web": 60}


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [])).collect() == []
    )
