"""Score texts with a back-off n-gram model that is too large for a single machine.

The model is a table of additive weights. A token's log10 probability is that of the unknown word,
plus any weights the model has for the token, its contexts and the n-grams ending in it. Every token
in a text is the one-word context of exactly one other, so its weight includes that context weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm.packets import (
    KeyIndex,
    pack_by_shard,
    distinct,
    unpack_column,
    packed,
    argsort_by_shard,
    assign_shards,
    union_tables,
    sum_by,
)
from tallyfit.llm.pitman_yor import compute_ngram_keys
from tallyfit.llm.rows import select_texts_with_id
from tallyfit.llm.words import mix64, list_parent_indices, split_batches, split_words
from tallyfit.operators.shards import repartition_by_shard
from tallyfit.sources.storage import ScratchTable
from tallyfit.sources.tables import create_small_dataframe

SHARD_BYTES = 16 * 2**20
WEIGHT_SCHEMA = (
    "shard int, is_frequent boolean, keys binary, weights binary, word_counts binary"
)

# Additive smoothing constant for the baseline unigram model.
_BASE_SMOOTHING = 0.1
# A key is frequent if it occurs at least once per this many tokens, which also caps the number of
# frequent keys of each type.
_FREQUENT_ONE_IN = 2**20

# Marks the end of every text and serves as the context for its first word.
_BOUNDARY_TOKEN_HASH = mix64(np.zeros(1))[0]
_SUM_COLUMNS = ("n_tokens", "n_known", "base_gain", "gain")
# Document ids with either their partial sums, or their lookup keys and per-document key counts.
_REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **dict.fromkeys(["doc_ids", "sums", "n_keys", "keys"], pa.binary()),
    }
)
_RESPONSE_SCHEMA = "shard int, doc_ids binary, sums binary"
_SETTINGS_SCHEMA = "order int, n_shards int, shard_bytes bigint, n_words bigint, n_tokens bigint, unknown double"


def build_token_columns(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token hashes at lags 0 to ``order - 1``, and each token's text index."""
    words = split_words(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], _BOUNDARY_TOKEN_HASH)
    offsets = words.bounds + np.arange(len(words.bounds))
    columns = [tokens]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets[:-1]] = _BOUNDARY_TOKEN_HASH
    return columns, list_parent_indices(offsets)


def count_shards(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about ``shard_bytes`` of text per shard."""
    n_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0]
    return (n_bytes or 0) // shard_bytes + 1


def split_shard_range(shards: range) -> list[range]:
    """Split a shard range in two. Processing one half at a time halves the scratch space."""
    middle = len(shards) // 2
    return [half for half in (shards[:middle], shards[middle:]) if half]


def build_weight_rows(
    keys: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    are_words: bool,
    n_tokens: int,
    n_shards: int,
) -> pa.Table:
    """Build ``WEIGHT_SCHEMA`` rows for keys that occur ``counts`` times in ``n_tokens`` tokens."""
    is_frequent = counts >= n_tokens / _FREQUENT_ONE_IN
    word_counts = counts[None][: int(are_words)]
    tables = [
        pack_by_shard(
            assign_shards(keys[mask], n_shards),
            is_frequent=flag,
            keys=keys[mask],
            weights=weights[mask].astype(np.float32),
            word_counts=word_counts[:, mask],
        )
        for flag, mask in ((np.True_, is_frequent), (np.False_, ~is_frequent))
    ]
    return union_tables(*tables)


class _WeightLookup:
    """In-memory lookup table for a subset of the model's weights."""

    def __init__(self, rows: pa.Table):
        rows = rows.take(
            np.argsort(pc.binary_length(rows["word_counts"]).to_numpy() == 0)
        )
        index = KeyIndex(unpack_column(rows, "keys"))
        counts = unpack_column(rows, "word_counts")
        self.find = index.find
        self.absent = len(index.order)
        weights = unpack_column(rows, "weights", dtype=np.float32)
        self._weights = np.append(weights.take(index.order), np.float32(0))
        # Unigram rows were sorted first, and only unigrams have a gain in the baseline model.
        word_positions = np.flatnonzero(index.order < len(counts))
        self._base_gains = np.zeros(len(self._weights))
        self._base_gains[word_positions] = np.log10(
            1 + counts[index.order[word_positions]] / _BASE_SMOOTHING
        )

    def sums(
        self, positions: np.ndarray, offsets: np.ndarray, has_words: bool = True
    ) -> np.ndarray:
        """Compute ``_SUM_COLUMNS`` for each slice of ``find`` results delimited by ``offsets``."""
        sums = np.zeros((len(_SUM_COLUMNS), len(offsets) - 1))
        non_empty = np.flatnonzero(np.diff(offsets))
        sums[3, non_empty] = np.add.reduceat(
            self._weights.take(positions), offsets[non_empty], dtype=float
        )
        if has_words:
            base_gains = self._base_gains.take(positions)
            sums[1, non_empty] = np.add.reduceat(
                base_gains > 0, offsets[non_empty], dtype=int
            )
            sums[2, non_empty] = np.add.reduceat(base_gains, offsets[non_empty])
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """A ``WEIGHT_SCHEMA`` table and its settings. ``unknown`` is a log10 probability."""

    weights: DataFrame
    order: int
    n_shards: int
    shard_bytes: int
    n_words: int
    n_tokens: int
    unknown: float

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        _, *settings = vars(self).values()
        self.weights.write.option("parquet.block.size", SHARD_BYTES).parquet(
            f"{path}/weights"
        )
        spark = self.weights.sparkSession
        create_small_dataframe(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(
            spark.read.schema(WEIGHT_SCHEMA).parquet(f"{path}/weights"), *settings
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per id.

        ``score`` is the log10 probability of the whole text including its end token. ``base_score``
        is the same under a unigram model with add-0.1 smoothing. Null text is treated as empty.
        Rows without a ``doc_id`` are dropped, and rows that share one are summed as one document.

        The frequent keys, whose number is bounded, are broadcast and looked up map-side. Only the
        remaining keys are shuffled to the model's shards, which avoids skew from hot keys.
        """
        texts = select_texts_with_id(docs)
        # Replicate each shard to spread the load when the input is larger than the training corpus.
        n_replicas = max(count_shards(texts, self.shard_bytes) // self.n_shards, 1)
        frequent_weights = self.weights.where("is_frequent").toArrow()
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(frequent_weights)
        shards = range(self.n_shards)
        partial_sums = [
            self._sums(texts, broadcast_weights, shard_range, n_replicas)
            for shard_range in split_shard_range(shards)
        ]
        sums = _sum_by_document(ScratchTable(*partial_sums).rows)
        broadcast_weights.destroy()

        n_tokens = col("n_tokens")
        unseen_prob = _BASE_SMOOTHING / (
            self.n_tokens + _BASE_SMOOTHING * (self.n_words + 1)
        )
        score = col("gain") + n_tokens * self.unknown
        return sums.select(
            "doc_id",
            n_tokens.cast("bigint"),
            col("n_known").cast("bigint"),
            (col("base_gain") + n_tokens * float(np.log10(unseen_prob))).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )

    def _sums(
        self,
        texts: DataFrame,
        broadcast_weights: Broadcast,
        shard_range: range,
        n_replicas: int,
    ) -> DataFrame:
        """Compute each document's partial ``_SUM_COLUMNS`` for the keys in ``shard_range``.

        A document gets one response from each shard it queries, so at most one per rare key. The
        responses are packed, shuffled to the document's home shard and aggregated there.
        """
        order = self.order
        n_shards = self.n_shards
        n_homes = len(shard_range) * n_replicas

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = _WeightLookup(broadcast_weights.value)
            for batch in split_batches(batches):
                ids = batch["doc_id"].to_numpy()
                columns, doc_indices = build_token_columns(batch["text"], order)
                offsets = np.searchsorted(doc_indices, np.arange(len(ids) + 1))
                sums = np.zeros((len(_SUM_COLUMNS), len(ids)))
                misses = []
                if shard_range.start == 0:
                    sums[0] = np.diff(offsets)
                ngram_keys, context_keys = compute_ngram_keys(columns)
                for keys in ngram_keys + context_keys[1:]:
                    shards = assign_shards(keys, n_shards)
                    selected = np.flatnonzero(
                        (shards >= shard_range.start) & (shards < shard_range.stop)
                    )
                    positions = lookup.find(keys[selected])
                    sums += lookup.sums(
                        positions,
                        np.searchsorted(selected, offsets),
                        keys is ngram_keys[0],
                    )
                    selected = selected[np.flatnonzero(positions == lookup.absent)]
                    misses.append(
                        (shards[selected], doc_indices[selected], keys[selected])
                    )

                shards, request_doc_indices, keys = map(np.concatenate, zip(*misses))
                # Routing depends only on the ids, so it is deterministic across task retries.
                home_shards = mix64(ids) % n_homes + shard_range.start * n_replicas
                sum_rows = pack_by_shard(home_shards, doc_ids=ids, sums=sums)
                replica_shards = (
                    shards * n_replicas
                    + (home_shards % n_replicas)[request_doc_indices]
                )
                lookup_rows = _build_requests(
                    replica_shards, ids, request_doc_indices, keys
                )
                yield from union_tables(
                    _REQUEST_SCHEMA.empty_table(), sum_rows, lookup_rows
                ).to_batches()

        shard = col("shard")
        weights = self.weights.where(
            ~col("is_frequent") & shard.between(shard_range[0], shard_range[-1])
        )
        replica_shards = explode(
            sequence(shard * n_replicas, (shard + 1) * n_replicas - 1)
        )
        rows = texts.mapInArrow(
            generate_requests, from_arrow_schema(_REQUEST_SCHEMA)
        ).unionByName(
            weights.withColumn("shard", replica_shards).drop("is_frequent"),
            allowMissingColumns=True,
        )
        sorted_rows = repartition_by_shard(rows, n_homes).sortWithinPartitions(
            "shard", isnotnull("doc_ids")
        )
        responses = sorted_rows.mapInArrow(
            partial(_process_requests, n_homes=n_homes), _RESPONSE_SCHEMA
        )
        schema = ", ".join(
            ["doc_id bigint", *(f"{name} double" for name in _SUM_COLUMNS)]
        )
        return repartition_by_shard(responses, n_homes).mapInArrow(
            _aggregate_responses, schema
        )


def _build_requests(
    shards: np.ndarray, ids: np.ndarray, doc_indices: np.ndarray, keys: np.ndarray
) -> pa.Table:
    order = argsort_by_shard(shards)
    shards = shards[order]
    doc_indices = doc_indices[order]
    is_shard_start = np.diff(shards, prepend=-1) != 0
    request_starts = np.flatnonzero(
        is_shard_start | (np.diff(doc_indices, prepend=-1) != 0)
    )
    n_keys = np.diff(request_starts, append=len(keys)).astype(np.int32)
    rows = pack_by_shard(
        shards[request_starts], doc_ids=ids[doc_indices[request_starts]], n_keys=n_keys
    )
    return rows.append_column(
        "keys", packed(keys[order], np.flatnonzero(is_shard_start))
    )


def _sum_by_document(sums: DataFrame) -> DataFrame:
    return sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
        ):
            yield shards[start], batch[start:end]


def _process_requests(
    batches: Iterator[pa.RecordBatch], n_homes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's weights, which must arrive first, then stream its lookup requests."""
    for _, shard_batches in groupby(_split_by_shard(batches), lambda item: item[0]):
        weight_batches, lookup = [], None
        for _, rows in shard_batches:
            n_weights = rows["doc_ids"].null_count
            if lookup is None:
                weight_batches.append(rows[:n_weights])
            if n_weights == len(rows):
                continue
            lookup = lookup or _WeightLookup(pa.Table.from_batches(weight_batches))
            requests = rows[n_weights:]
            sum_rows, lookup_rows = (
                requests.filter(requests[name].is_valid()) for name in ("sums", "keys")
            )
            partial_sums = unpack_column(sum_rows, "sums", len(_SUM_COLUMNS), float)
            ids = np.append(
                unpack_column(sum_rows, "doc_ids"),
                unpack_column(lookup_rows, "doc_ids"),
            )
            unique_indices, group_ids = distinct(ids)
            offsets = np.append(
                0, np.cumsum(unpack_column(lookup_rows, "n_keys", dtype=np.int32))
            )
            lookup_sums = lookup.sums(
                lookup.find(unpack_column(lookup_rows, "keys")), offsets
            )
            sums = sum_by(group_ids, np.hstack([partial_sums, lookup_sums]))
            yield from pack_by_shard(
                mix64(ids[unique_indices]) % n_homes,
                doc_ids=ids[unique_indices],
                sums=sums,
            ).to_batches()


def _aggregate_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for responses in batches:
        ids = unpack_column(responses, "doc_ids")
        unique_indices, group_ids = distinct(ids)
        sums = sum_by(
            group_ids, unpack_column(responses, "sums", len(_SUM_COLUMNS), float)
        )
        yield pa.record_batch(
            [ids[unique_indices], *sums], names=["doc_id", *_SUM_COLUMNS]
        )
