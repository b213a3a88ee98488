"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    inline,
    lit,
    log,
    lower,
    posexplode,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyfit.functions.vectors import array_literal
from tallyfit.operators.joins import BROADCAST_BYTES, prepare_lookup_table
from tallyfit.session import repartition_for_parallelism
from tallyfit.sources.storage import checkpointed

# Fingerprint placeholder for a subset that contains none of the text's terms.
_EMPTY_SUBSET_MARKER = "-"
_SEPARATOR = ":"
_MAX_SUBSETS = 32
_SMALLINTS = range(-(2**15), 2**15)


@dataclass(frozen=True)
class IMatch:
    """Builds fingerprints from terms whose IDF, ``ln(n_docs / document frequency)``, is in a range.

    Very common terms carry little information, and very rare ones are mostly noise. The default
    range keeps terms found in about 1 in 7 to 1 in 1100 documents. This bounds the lexicon size by
    ``exp(max_idf)`` times the mean number of distinct terms per document, for any corpus size.

    Random subset ``k`` (1-based) samples a fraction ``k ** -decay`` of these terms. An edit changes
    only the hashes of subsets that contain an edited term: the first hash is the classic signature
    over the full lexicon, and later hashes are increasingly robust to edits.
    """

    min_idf: float = 2.0
    max_idf: float = 7.0
    subsets: int = 32
    decay: float = 1.6
    seed: int = 0
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self):
        if not 1 <= self.subsets <= _MAX_SUBSETS:
            raise ValueError(f"subsets must be between 1 and {_MAX_SUBSETS}")

    def lexicon(self, docs: DataFrame) -> DataFrame:
        """Return each in-range ``term`` and its ``idf``. Null and duplicate texts are counted."""
        texts = repartition_for_parallelism(docs.select("text"))
        n_docs = docs.count()
        doc_freqs = (
            texts.select(explode(_distinct_terms()).alias("term"))
            .groupBy("term")
            .count()
        )
        terms = doc_freqs.select("term", log(lit(n_docs) / col("count")).alias("idf"))
        return terms.filter(
            (col("term") != "") & col("idf").between(self.min_idf, self.max_idf)
        )

    def fingerprints(
        self,
        docs: DataFrame,
        lexicon: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``keys`` and ``fingerprint``: a hash of the sorted, distinct terms in each subset.

        Fingerprints are comparable only if built with the same lexicon and settings. Texts are not
        truncated. A text with no lexicon terms, such as an empty or null one, falls back to a hash
        of the full text and matches only exact duplicates. Rows with equal keys, including null,
        are fingerprinted together as one document.

        If ``carry`` lists passthrough columns, every input row is returned with those columns and
        its document's fingerprint, which avoids recomputing ``docs`` for a join. The result is
        partitioned by ``keys``, so joining on them does not shuffle it.
        """
        key_aliases = {f"key_{i}": key for i, key in enumerate(keys)}
        key_cols = [col(key).alias(alias) for alias, key in key_aliases.items()]
        texts = repartition_for_parallelism(
            docs.select(*key_cols, struct(*carry).alias("row"), "text")
        )
        terms = texts.withColumn("whole", xxhash64(_text_or_empty())).select(
            *key_aliases, "row", "whole", posexplode(_distinct_terms())
        )
        term_ids, decode_term_id = _dictionary_encode_terms(self._codes(lexicon))
        term_ids = prepare_lookup_table(term_ids, self.broadcast_bytes)
        encoded = terms.join(term_ids, col("col") == col("term"), "left")
        # Always keep the first term so that every text reaches the aggregation.
        is_first = col("pos") == 0
        filtered = encoded.filter(col("number").isNotNull() | is_first)
        filtered = filtered.withColumn("row", when(is_first, col("row")))
        by_doc = filtered.groupBy(*key_aliases).agg(
            array_distinct(collect_list("number")).alias("numbers"),
            F.min("whole").alias("whole"),
            collect_list("row").alias("rows"),
        )
        by_doc = by_doc.withColumn(
            "codes", sort_array(transform("numbers", decode_term_id))
        )

        def hash_subset(codes: Column) -> Column:
            return when(size(codes) > 0, F.hex(xxhash64(codes))).otherwise(
                _EMPTY_SUBSET_MARKER
            )

        bits = array(
            *(lit(1 << subset).cast("bigint") for subset in range(self.subsets))
        )
        subsets = transform(
            bits, lambda bit: F.filter("codes", lambda x: x.bitwiseAND(bit) != 0)
        )
        hashes = when(size("codes") > 0, transform(subsets, hash_subset)).otherwise(
            array_repeat(F.hex("whole"), self.subsets)
        )
        return by_doc.withColumn("fingerprint", array_join(hashes, _SEPARATOR)).select(
            *(col(alias).alias(key) for alias, key in key_aliases.items()),
            *([inline("rows")] if carry else []),
            "fingerprint",
        )

    def _codes(self, lexicon: DataFrame) -> DataFrame:
        """Pack each term's hash (high bits) and subset mask (low bits) into a cheap sort key."""
        membership = lit(0)
        for subset in range(self.subsets):
            draw = xxhash64(lit(self.seed), lit(subset), "term") / 2.0**64 + 0.5
            membership += (draw <= (subset + 1) ** -self.decay).cast("bigint") * (
                1 << subset
            )
        code = shiftleft(xxhash64("term"), _MAX_SUBSETS).bitwiseOR(membership)
        return checkpointed(lexicon.select("term", code.alias("code")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda x, y: when(
            (x != _EMPTY_SUBSET_MARKER) | (y != _EMPTY_SUBSET_MARKER), x == y
        ),
    )
    n_matches = array_size(F.filter(matches, lambda is_match: is_match))
    return try_divide(n_matches, array_size(array_compact(matches)))


def _dictionary_encode_terms(
    codes: DataFrame,
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Return a compact id (``number``) to shuffle for each ``term``, and an id-to-code decoder.

    An id is a quarter the size of a code. If there are too many terms for a smallint, the codes
    themselves are used as ids, so at most 512 KB is collected to the driver.
    """
    if codes.count() > len(_SMALLINTS):
        return codes.withColumnRenamed("code", "number"), lambda term_id: term_id
    sorted_codes = array_literal(
        sorted({row.code for row in codes.select("code").collect()}), "bigint"
    )
    index = dense_rank().over(Window.orderBy("code")) - 1
    term_ids = codes.select(
        "term", (index + _SMALLINTS.start).cast("smallint").alias("number")
    )
    return term_ids, lambda term_id: sorted_codes[term_id - _SMALLINTS.start]


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _distinct_terms() -> Column:
    """Return distinct lowercase alphanumeric tokens. Never empty, but may contain ``""``."""
    return array_distinct(split(lower(_text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"))
