"""Small synthetic corpora and pure Python reference implementations of shared operator logic."""

import random
import re
import string

from pyspark.sql.functions import lit

from tallyfit.sources.tables import create_small_dataframe

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank size score piece shard keep key term window digest weight version rule host address "
    "payload blocks n_bytes component_id held_out"
).split()


def generate_text(seed, n_words, vocabulary=3000):
    """Generate synthetic lowercase words, skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("bdfgklmnrt"[int(d)] + "a" for d in str(n)) for n in word_ids
    )


def replace_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a documents DataFrame from strings (ids start at 0) or ``(id, text[, source])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        create_small_dataframe(
            spark, padded_rows, "doc_id bigint, text string, source string"
        )
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


LONG_TEXT = generate_text("long", 200_000, vocabulary=50_000)

# Covers nulls in every column, blank and very long texts, a tie, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (4, LONG_TEXT, "books"),
    (5, "Same twice", None),
    (6, "same\nTWICE", "web"),
    (7, generate_text(7, 30), "web"),
    (7, generate_text(7, 30), "web"),
    (None, "no id", "web"),
    (-(2**63), "x" * 5000 + " É\xa0é \U0001f600", "é"),
    (2**63 - 1, "one", "web"),
]
