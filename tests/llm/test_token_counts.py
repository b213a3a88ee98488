"""Tests for prefix token counts against encoding each prefix with the tokenizers library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfit.llm import queries
from tallyfit.llm.prefix_bpe import PrefixCounter
from tallyfit.llm.token_counts import (
    max_prefix_length,
    compute_prefix_token_counts,
    prefix_token_count,
    truncated,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows_equal, read_rows

# Synthetic fragments that trigger special cases in normalizers and pre-tokenizers.
TEXT_FRAGMENTS = [
    *"   \n\t\xa0\x85\x1c\x00'esİΣẞé!.1²中\U0001f600",
    *("re", "'LL", "'ve", "the", "aaa", "23", "<|endoftext|>", "<|"),
    *"\N{EN QUAD}\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG KIYEOK}",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


def _file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count_tokens(tokenizer, texts):
    return [
        len(x) for x in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def _prefixes(text):
    return [text[:length] for length in range(len(text) + 1)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(_file())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_prefix_counts_match_reference_tokenizer(name):
    definition = Path(_file(name)).read_text()
    counter = PrefixCounter(definition)
    reference_tokenizer = Tokenizer.from_str(definition)

    @given(st.lists(TEXTS, min_size=1))
    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    def check_prefix_counts(texts):
        expected = [
            _count_tokens(reference_tokenizer, _prefixes(text)) for text in texts
        ]
        assert counter.prefix_counts(pa.array(texts)).to_pylist() == expected

    check_prefix_counts()


def test_corpus_token_totals_match_reference_tokenizer(spark, tables, tokenizer):
    docs = read_rows(tables, "documents")
    counts = _count_tokens(tokenizer, (doc["text"] for doc in docs))
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 2048)
        for doc, n in zip(docs, counts)
    ]
    assert_rows_equal(queries.token_totals(spark, tables), expected)


def test_handles_edge_case_documents(spark, tokenizer):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, "ab" * 50_000 + "e\N{COMBINING ACUTE ACCENT}<|endoftext|>"),
    ]
    texts = [row[1] or "" for row in rows]
    totals_df = compute_prefix_token_counts(documents(spark, rows), _file()).select(
        "doc_id", "n_bytes", prefix_token_count()
    )
    byte_lengths = (len(text.encode()) for text in texts)
    assert_rows_equal(
        totals_df,
        zip((row[0] for row in rows), byte_lengths, _count_tokens(tokenizer, texts)),
    )
    assert compute_prefix_token_counts(documents(spark, []), _file()).collect() == []


def test_truncates_to_token_budget_using_stored_counts(spark, tokenizer, tmp_path):
    text = "Unbelievable information, they're saying: café 2024"
    compute_prefix_token_counts(documents(spark, [text]), _file()).write.parquet(
        f"{tmp_path}/tables"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/tables")
    counts = _count_tokens(tokenizer, _prefixes(text))
    assert counts != sorted(counts)
    budgets = range(counts[-1] + 2)
    max_lengths = [
        max(length for length, n in enumerate(counts) if n <= budget)
        for budget in budgets
    ]
    assert list(stored_df.select(*map(truncated, budgets)).first()) == [
        text[:length] for length in max_lengths
    ]
    result_df = stored_df.select(
        prefix_token_count(-1),
        prefix_token_count(15),
        prefix_token_count(999),
        max_prefix_length(-1),
    )
    assert tuple(result_df.first()) == (0, counts[15], counts[-1], None)


def test_rejects_unsupported_tokenizer():
    definition = json.loads(Path(_file()).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    with pytest.raises(ValueError, match="byte-level BPE"):
        PrefixCounter(json.dumps(definition))
