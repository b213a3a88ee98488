"""Tests for text tokenization and hashing against a regex-based reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import words
from tests.llm.corpus import tokenize

TEXT_FRAGMENTS = [
    " ",
    "\t",
    "\x0b",
    "\x00",
    "\xa0",
    "a",
    "A",
    "É",
    "é",
    "abcdefgh",
    "b" * 60,
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    actual = words.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [tokenize(text) for text in texts]
    assert (actual.bounds[1:] - actual.bounds[:-1]).tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_terms_ignore_case_and_punctuation():
    texts = ["Élan, 1,250.5km \U0001f600 中文 ÉLAN.", None, "7."]
    terms = words.split_terms(pa.array(texts), stem_lengths=[4])
    raw_terms = [
        texts[0][start:end] for start, end in zip(terms.starts[:6], terms.ends)
    ]
    assert raw_terms == ["Élan", "1,250.5", "km", "中", "文", "ÉLAN"]
    assert terms.bounds.tolist() == [0, 6, 6, 7]
    assert terms.hashes[0] == terms.hashes[5] == terms.stems[0][0]
    assert terms.is_number.nonzero()[0].tolist() == [1, 6]
    assert terms.is_capitalised.nonzero()[0].tolist() == [0]


def test_split_batches_covers_every_row_once():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 100] * 5})
    chunks = list(words.split_batches([batch[:0], batch], run_bytes=2000))
    assert len(chunks) >= 5 and pa.concat_batches(chunks) == batch
