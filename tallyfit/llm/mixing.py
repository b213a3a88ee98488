"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyfit.llm.rows import unused_column_name, deduplicate_by_id
from tallyfit.llm.words import get_batch_slices, split_words
from tallyfit.operators.ranking import number_rows
from tallyfit.session import repartition_for_parallelism
from tallyfit.sources.storage import materialize
from tallyfit.sources.tables import create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The source table is built on the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
# Shrink blocks until each source's weighted share spans this many, to bound the rounding error.
_MIN_BLOCKS = 512

_PIECE_COLUMNS = ("shard", "epoch", "first_word", "n_words")
_SOURCE_SCHEMA = (
    "source_index int, source string, source_size bigint, target double, "
    "origin bigint, n_blocks bigint, first_block bigint"
)


class MixPlan(NamedTuple):
    """Sampling plan for a mix of sources.

    ``documents``: ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``quotas``: the integer number of blocks (``quota``) per ``shard`` and ``source``.
    ``pieces``: the word spans (``first_word``, ``n_words``) of each ``doc_id`` assigned to a
    ``shard`` and ``epoch``. Most pieces are whole documents.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(0, "taken")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with its document's columns and ``text`` sliced to the piece.

        Columns from ``pieces`` overwrite document columns of the same name.
        """
        temp_name = unused_column_name(docs, "piece")
        piece = col(temp_name)
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*_PIECE_COLUMNS)).alias(temp_name)
        )
        rows = deduplicate_by_id(docs, _version()).join(
            pieces_by_doc.hint("merge"), "doc_id"
        )
        slice_udf = arrow_udf(_slice_texts, "array<string>")
        texts = slice_udf(
            col("text").cast("string"), piece["first_word"], piece["n_words"]
        )
        with_texts = arrays_zip(piece.alias("at"), texts.alias("text"))
        rows = rows.withColumn(temp_name, explode(with_texts))
        fields = {column: piece["at"][column] for column in _PIECE_COLUMNS}
        return rows.withColumns({"text": piece["text"], **fields}).drop(temp_name)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_words: int = 2**22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is ``total_share`` times the corpus word count.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the list of
    all sources, sorted by code point with null last. Sources without a weight are not sampled.
    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed among the
    others by weight.

    Each source's documents are concatenated in seeded order and split into blocks of
    ``block_words`` words (fewer if the corpus is too small to approximate the targets otherwise).
    Blocks are allocated one at a time to the source with the highest quotient, with ties going to
    the earlier source. They fill shards of ``shard_words`` sequentially, so each shard reflects the
    weights of the sources not yet exhausted. Each source fills its quotas with consecutive blocks
    from a seeded offset. Since the documents are shuffled, this gives a random sample while
    splitting very few of them.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled;
    long texts span multiple blocks. Rows with a null ID are dropped and the rest are deduplicated
    by ID. The result depends only on the rows and the seed.
    """
    spark = docs.sparkSession
    sizes = _compute_document_sizes(docs)
    totals = sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    word_counts = np.array([row[1] for row in totals], np.int64)
    weights_by_name = weights(names) if callable(weights) else weights
    source_weights = np.array([weights_by_name.get(name, 0) for name in names], float)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")

    targets = allocate_capped_shares(
        source_weights, max_epochs * word_counts, total_share * word_counts.sum()
    )
    min_share = targets.sum() * min(
        source_weights[source_weights > 0] / source_weights.sum(), default=0
    )
    block_words = int(np.clip(min_share // _MIN_BLOCKS, 1, block_words))
    n_blocks = -(-word_counts // block_words)
    total_blocks = round(float((targets * n_blocks / np.maximum(word_counts, 1)).sum()))

    first_blocks = np.random.default_rng(seed).integers(np.maximum(n_blocks, 1))
    columns = (
        word_counts,
        targets,
        np.cumsum(word_counts) - word_counts,
        n_blocks,
        first_blocks,
    )
    rows = zip(range(len(names)), names, *(column.tolist() for column in columns))
    sources = broadcast(create_small_dataframe(spark, rows, _SOURCE_SCHEMA))

    source_lookup = sources.withColumnRenamed("source", "name")
    documents = sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    blocks_per_shard = max(shard_words // block_words, 1)
    quotas = _compute_shard_quotas(
        spark, source_weights, max_epochs * n_blocks, total_blocks, blocks_per_shard
    )
    quotas = quotas.join(sources, "source_index")
    overlaps = _map_documents_to_blocks(documents, block_words, seed).join(
        _select_blocks(quotas).hint("merge"), ["source_index", "block"]
    )
    pieces = overlaps.groupBy("doc_id", "shard", "epoch", "has_wrapped").agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        quotas.select("shard", "source", "quota"),
        pieces.select("doc_id", *_PIECE_COLUMNS),
        block_words,
    )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``caps`` (water-filling)."""
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(caps[order] / weights[order])]
    capped_total = np.cumsum(caps[order]) - caps[order]
    remaining_weight = np.cumsum(weights[order][::-1])[::-1]
    level = np.max((total - capped_total) / remaining_weight, initial=0)
    return np.minimum(level * weights, caps)


def apportion_sainte_lague(
    weights: np.ndarray, caps: np.ndarray, n_seats: int
) -> np.ndarray:
    """Allocate each seat to the entry with the highest ``weight / (2 * seats + 1)``, up to its cap.

    The cutoff quotient is found by bisection, so the cost does not grow with the number of seats.
    """

    def seats_at(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), caps).astype(np.int64)

    low = 0.0
    high = np.max((caps[weights > 0] + 1) / weights[weights > 0], initial=0)
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if seats_at(middle).sum() <= n_seats else (low, middle)
        )
    seats = seats_at(low)
    tied = np.flatnonzero(seats_at(high) > seats)
    seats[tied[: n_seats - seats.sum()]] += 1
    return seats


def _version() -> Column:
    """Return a content hash used as a deterministic tiebreaker between rows with the same ID."""
    return xxhash64(col("text").cast("string"), col("source").cast("string"))


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [
        np.diff(split_words(texts[rows]).bounds) for rows in get_batch_slices(texts)
    ]
    return pa.array(np.concatenate(counts))


def _slice_texts(texts: pa.Array, first_words: pa.Array, n_words: pa.Array) -> pa.Array:
    pieces = []
    for rows in get_batch_slices(texts):
        words = split_words(texts[rows])
        n_pieces = first_words[rows].value_lengths().to_numpy()
        first_idx = (
            np.repeat(words.bounds[:-1], n_pieces)
            + first_words[rows].flatten().to_numpy()
        )
        last_idx = first_idx + n_words[rows].flatten().to_numpy() - 1
        spans = zip(words.starts[first_idx], words.ends[last_idx])
        substrings = pa.array(
            [words.data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        pieces.append(
            pa.ListArray.from_arrays(
                np.cumsum([0, *n_pieces]), substrings.view(pa.string())
            )
        )
    return pa.concat_arrays(pieces)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    rows = repartition_for_parallelism(
        docs.select("doc_id", "source", "text").filter(col("doc_id").isNotNull())
    )
    sizes = rows.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        arrow_udf(_count_words, "bigint")(col("text").cast("string")).alias("size"),
        _version().alias("version"),
    )
    return materialize(deduplicate_by_id(sizes, col("version")).drop("version"))


def _compute_shard_quotas(
    spark: SparkSession,
    weights: np.ndarray,
    caps: np.ndarray,
    total_blocks: int,
    blocks_per_shard: int,
) -> DataFrame:
    """Compute each shard's block quota per source.

    Shards can be computed independently, as a source's allocation never shrinks as the total grows.
    """

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                before = apportion_sainte_lague(weights, caps, shard * blocks_per_shard)
                after = apportion_sainte_lague(
                    weights, caps, min((shard + 1) * blocks_per_shard, total_blocks)
                )
                source_idx = np.flatnonzero(after > before)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(source_idx), shard),
                        "source_index": source_idx.astype(np.int32),
                        "first_seat": before[source_idx],
                        "quota": (after - before)[source_idx],
                    }
                )

    shards = spark.range(-(-total_blocks // blocks_per_shard))
    schema = "shard bigint, source_index int, first_seat bigint, quota bigint"
    return shards.mapInArrow(apportion, schema)


def _select_blocks(quotas: DataFrame) -> DataFrame:
    allocations = quotas.selectExpr(
        "*", "explode(sequence(first_seat, first_seat + quota - 1)) AS seat"
    )
    return allocations.selectExpr(
        "shard",
        "source_index",
        "seat div n_blocks AS epoch",
        "(first_block + seat) % n_blocks AS block",
        "first_block + seat % n_blocks >= n_blocks AS has_wrapped",
    )


def _map_documents_to_blocks(
    documents: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Find each document's overlap with its source's blocks. Range partitioning handles skew."""
    rows = documents.filter("size > 0").selectExpr(
        "doc_id", "source_index", "origin", "size", "size AS reach"
    )
    sort_keys = ["source_index", xxhash64(lit(seed), "doc_id"), "doc_id"]
    doc_spans = number_rows(
        rows, sort_keys, "position", accumulated=["reach"]
    ).rows.selectExpr(
        "doc_id",
        "source_index",
        "reach - origin - size AS start",
        "reach - origin AS stop",
    )
    blocks_expr = f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block"
    overlap_start = greatest("start", col("block") * block_words)
    overlap_end = least("stop", (col("block") + 1) * block_words)
    return doc_spans.selectExpr("*", blocks_expr).withColumns(
        {
            "first_word": overlap_start - col("start"),
            "n_words": overlap_end - overlap_start,
        }
    )
