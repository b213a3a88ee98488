"""Token counts for every prefix of a text, for length lookups and truncation without re-encoding."""

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    greatest,
    least,
    left,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from tallyfit.llm.prefix_bpe import PrefixCounter, check_supported
from tallyfit.llm.words import split_batches
from tallyfit.session import repartition_for_parallelism

# Large batches are more efficient because each distinct word is looked up only once per batch.
_BATCH_BYTES = 12 * 2**20


def compute_prefix_token_counts(
    docs: DataFrame, tokenizer_file: str, keep_text: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text`` (if ``keep_text``), ``n_bytes`` and ``prefix_tokens`` per row.

    ``prefix_tokens[k]`` is the token count of the first ``k`` code points encoded on their own. No
    special tokens are added; any that appear in the text count as one token each. All input rows
    are preserved, including duplicates and rows with a null id. Null text is treated as empty, and
    long texts are not truncated. ``tokenizer_file`` is read once, on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(json.loads(definition))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so the counter and its caches persist too.
        state = broadcast_state.value
        if "counter" not in state:
            state["counter"] = PrefixCounter(state["definition"])
        for batch in split_batches(batches, run_bytes=_BATCH_BYTES):
            prefix_counts = state["counter"].prefix_counts(batch["text"])
            yield batch.select(passthrough_cols).append_column(
                "prefix_tokens", prefix_counts
            )

    text = coalesce(col("text").cast("string"), lit(""))
    n_bytes = octet_length(text).cast("bigint")
    texts = repartition_for_parallelism(
        docs.select("doc_id", text.alias("text"), n_bytes.alias("n_bytes"))
    )
    passthrough_cols = [name for name in texts.columns if keep_text or name != "text"]
    result = texts.select(
        *passthrough_cols, lit(None).cast("array<int>").alias("prefix_tokens")
    )
    return texts.mapInArrow(count_tokens, result.schema)


def prefix_token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` code points (default: the whole text)."""
    prefix_counts = col("prefix_tokens")
    last_index = size(prefix_counts) - 1
    index = (
        last_index
        if n_chars is None
        else greatest(least(lit(n_chars), last_index), lit(0))
    )
    return prefix_counts[index.cast("int")].cast("bigint")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    The result is null for a negative budget. Token counts can decrease as a word is completed, so
    the prefix may extend past the point where the budget is first exceeded.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= budget, length)
    )
    return array_max(valid_lengths)


def truncated(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``budget`` tokens."""
    return left("text", max_prefix_length(budget))
