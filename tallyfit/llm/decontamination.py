"""Detect benchmark contamination in documents, even with substituted numbers, names and units."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    forall,
    lag,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallyfit.llm import templates
from tallyfit.llm.rows import select_texts_with_id
from tallyfit.llm.words import split_batches
from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.sources.storage import materialize

# Maximum Bloom filter size in 64-bit words (32 MiB).
_MAX_BLOOM_WORDS = 2**22
# Offsets of the fields in a window's hash that select the three bits to set in its filter word.
_BLOOM_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class TemplateMatcher:
    """Matches n-grams of ``window`` terms between documents and items ``(item_id, text)``.

    A passage is a leak if it covers ``min_terms`` of an item's terms or a ``min_share`` fraction,
    either verbatim or as a template with consistently filled slots: each value in the item maps to
    a single value in the passage, and distinct names stay distinct. Case and punctuation are
    ignored. Items shorter than a window must match in full, and items with fewer than
    ``shortest_item`` terms are ignored.

    Texts are not truncated. Texts and items that are null or have no words never match. Documents
    with a null id are dropped, rows sharing an id are scored together, and items are deduplicated.
    """

    window: int = 8
    min_terms: int = 13
    min_share: float = 0.6
    shortest_item: int = 5

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per passage that shares windows with a benchmark item.

        Columns: ``doc_id``, ``item_id``, the passage's ``start`` and ``end`` in code points,
        ``coverage`` of the item, ``n_changed`` slots, ``consistent`` and ``is_leak``.

        A Bloom filter of the item windows drops most non-matching windows before the shuffle. It
        has no false negatives, and the subsequent join is exact for a benchmark of any size.
        """
        items = materialize(self._item_windows(benchmark))
        hits = (
            self._document_windows(docs, items)
            .alias("doc")
            .join(items.alias("item"), "window")
        )
        pairs = arrays_zip(
            col("item.kinds").alias("kind"),
            col("item.terms").alias("asked"),
            col("doc.terms").alias("found"),
        )
        aligned = hits.select(
            col("doc.id").alias("doc_id"),
            col("item.id").alias("item"),
            (col("doc.position") - col("item.position")).alias("shift"),
            "item.position",
            "item.n_terms",
            "doc.start",
            "doc.end",
            pairs.alias("pairs"),
        )
        passages = self._judged(self._in_passages(aligned))
        item_ids = benchmark.select(_item_key().alias("item"), "item_id").distinct()
        columns = ("start", "end", "coverage", "n_changed", "consistent", "is_leak")
        return passages.join(prepare_lookup_table(item_ids), "item").select(
            "doc_id", "item_id", *columns
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated``, ``n_leaks`` and highest-coverage leak."""
        top_leak = F.max(
            struct("coverage", "item_id", "n_changed", "start", "end")
        ).alias("leak")
        leaks = self.matches(docs, benchmark).filter("is_leak")
        by_doc = leaks.groupBy("doc_id").agg(count("*").alias("n_leaks"), top_leak)
        rows = (
            docs.select("doc_id")
            .dropna()
            .join(by_doc, "doc_id", "left")
            .fillna(0, "n_leaks")
        )
        contaminated = (col("n_leaks") > 0).alias("contaminated")
        return rows.select("doc_id", contaminated, "n_leaks", "leak.*")

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        contaminated_ids = (
            self.matches(docs, benchmark).filter("is_leak").select("doc_id").distinct()
        )
        docs_with_id = docs.filter(col("doc_id").isNotNull())
        return docs_with_id.join(
            prepare_lookup_table(contaminated_ids), "doc_id", "left_anti"
        )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        widths = range(min(self.shortest_item, self.window), self.window + 1)

        def extract_item_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from templates.extract_windows(batch["id"], batch["text"], widths)

        texts = benchmark.select(
            _item_key().alias("id"), col("text").cast("string")
        ).distinct()
        all_windows = texts.mapInArrow(extract_item_windows, templates.WINDOW_SCHEMA)
        return all_windows.filter(size("terms") == least("n_terms", lit(self.window)))

    def _document_windows(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        n_windows, widths = items.agg(count("*"), collect_set(size("terms"))).first()
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(items, n_windows)
        )

        def may_match(hashes: np.ndarray) -> np.ndarray:
            bloom_words = bloom.value[hashes & (len(bloom.value) - 1)]
            bits = [
                bloom_words >> (hashes >> shift & 63) for shift in _BLOOM_BIT_SHIFTS
            ]
            return bits[0] & bits[1] & bits[2] & 1

        def extract_doc_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from templates.extract_windows(
                    batch["doc_id"], batch["text"], widths, may_match
                )

        return select_texts_with_id(docs).mapInArrow(
            extract_doc_windows, templates.WINDOW_SCHEMA
        )

    def _in_passages(self, aligned: DataFrame) -> DataFrame:
        """Assign passage ids, grouping windows by alignment shift and allowing small insertions."""
        window_spec = Window.partitionBy("doc_id", "item").orderBy("shift")
        is_new_passage = (
            col("shift") - lag("shift").over(window_spec) > self.window // 2
        )
        flagged = aligned.withColumn("is_apart", is_new_passage)
        return flagged.withColumn("passage", count_if("is_apart").over(window_spec))

    def _judged(self, hits: DataFrame) -> DataFrame:
        terms = hits.select("*", posexplode("pairs").alias("offset", "pair"))
        term_pos = col("position") + col("offset")
        pair = col("pair")
        passages = terms.groupBy("doc_id", "item", "passage", "n_terms").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            size(collect_set(term_pos)).alias("n_covered"),
            size(collect_set(when(pair["asked"] == pair["found"], term_pos))).alias(
                "n_literal"
            ),
            collect_set(when(pair["kind"] != templates.WORD, pair)).alias("slots"),
            size(collect_set(when(forall("pairs", _is_exact_match), term_pos))).alias(
                "n_quoted"
            ),
        )
        name_slots = F.filter("slots", lambda slot: slot["kind"] == templates.NAME)
        consistent = _all_distinct(col("slots")["asked"]) & _all_distinct(
            name_slots["found"]
        )
        threshold = least(lit(self.min_terms), self.min_share * col("n_terms"))
        is_leak = (col("n_quoted") >= threshold) | (
            consistent & (col("n_covered") >= threshold)
        )
        return passages.withColumns(
            {
                "coverage": col("n_covered") / col("n_terms"),
                "n_changed": col("n_covered") - col("n_literal"),
                "consistent": consistent,
                "is_leak": is_leak,
            }
        )


def _item_key() -> Column:
    return xxhash64(col("text").cast("string"))


def _is_exact_match(pair: Column) -> Column:
    return pair["asked"] == pair["found"]


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    bloom_words = np.zeros(min(4 << n_windows.bit_length(), _MAX_BLOOM_WORDS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))" for n in _BLOOM_BIT_SHIFTS
    )
    by_word = windows.groupBy(col("window").bitwiseAND(len(bloom_words) - 1))
    indices, masks = by_word.agg(bit_or(expr(mask_sql))).toArrow().columns
    bloom_words[indices.to_numpy()] = masks.to_numpy()
    return bloom_words
