"""Train a hierarchical Pitman-Yor language model on all tokens of a corpus.

N-gram counts are partitioned into shards of bounded size. In each sweep, every shard reports its
partial counts for each word and restaurant to the shard that owns the key, receives the global
totals in reply, and resamples its seating. Each step is checkpointed to shared scratch storage, so
losing an executor reruns only its own tasks. Checkpoints are bucketed by shard, so after counting
only reports and replies are shuffled, never the n-grams.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyfit.llm.packets import (
    pack_by_shard,
    distinct,
    unpack_column,
    packed,
    argsort_by_shard,
    assign_shards,
    union_tables,
    sum_by,
)
from tallyfit.llm.perplexity import (
    SHARD_BYTES,
    WEIGHT_SCHEMA,
    LanguageModel,
    count_shards,
    split_shard_range,
    build_token_columns,
    build_weight_rows,
)
from tallyfit.llm.pitman_yor import (
    PitmanYor,
    RootCounts,
    Seats,
    Shard,
    compute_ngram_keys,
)
from tallyfit.llm.words import split_batches
from tallyfit.operators.shards import (
    BUCKET_KEY,
    ShardBucketing,
    count_tasks,
    repartition_by_shard,
    per_shard,
)
from tallyfit.session import repartition_for_parallelism
from tallyfit.sources.storage import ScratchTable

_NGRAM_SCHEMA = "shard int, grams binary, counts binary"
_REPORT_SCHEMA = "shard int, sender int, keys binary, uses binary, seats binary"
_REPLY_SCHEMA = f"{_REPORT_SCHEMA}, root array<bigint>"
# Each shard has one row of n-grams and table counts, plus report rows with a non-null sender.
_STATE_SCHEMA = f"{_REPORT_SCHEMA}, grams binary, counts binary, tables binary"

# Scratch table sections. Each is deleted as soon as no later step reads it.
_FIRST_STATE, _FIXED_REPORTS, _FIXED_NGRAMS, _FIXED_TOTALS = range(4)
# Sentinel shard ID: the destination of summary rows, and the sender of reports that need no reply.
_NO_SHARD = -1
# Serialization dtype for customer and table counts. Exact up to 16 million, close enough beyond.
_SEATING_DTYPE = np.float32


def train_language_model(
    docs: DataFrame, model: PitmanYor = PitmanYor(), shard_bytes: int = SHARD_BYTES
) -> LanguageModel:
    """Train a language model on the ``text`` of every row, including duplicates.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or
    blank text yields only the end token. There is no pruning or truncation. For empty input, every
    token maps to the unknown word, which then has probability 1. Each shard holds the n-grams of
    about ``shard_bytes`` of text; the model is independent of both shard size and partitioning.
    """
    texts = docs.select(col("text").cast("string"))
    trainer = _ShardedTrainer(
        docs.sparkSession, model, count_shards(texts, shard_bytes)
    )
    return trainer.run(repartition_for_parallelism(texts), shard_bytes)


class _ShardedTrainer:
    """Trainer that keeps repeated bigrams in shard ``s`` and singletons in shard ``n_shards + s``.

    Most bigrams are singletons. A single customer always has one table, so the sweeps skip them.
    """

    def __init__(self, spark: SparkSession, model: PitmanYor, n_shards: int):
        self._model, self._n_shards = model, n_shards
        self._homes = ShardBucketing(spark, 2 * n_shards, count_tasks(spark, n_shards))

    def run(self, texts: DataFrame, shard_bytes: int) -> LanguageModel:
        shard, n_shards = col("shard"), self._n_shards
        bucketing = self._homes
        source_shard = coalesce("sender", "shard")
        section = (
            when(source_shard < n_shards, _FIRST_STATE)
            .when(col("sender").isNotNull(), _FIXED_REPORTS)
            .otherwise(_FIXED_NGRAMS)
        )
        initial_df = self._count(texts, shard_bytes).withColumn("section", section)
        counts_table = bucketing.store(initial_df, source_shard, section_by="section")
        state = _read_section(counts_table, _FIRST_STATE)
        fixed_ngrams = _read_section(counts_table, _FIXED_NGRAMS)

        # Singleton reports never change, so shuffle them to the key owners and aggregate only once.
        merged_df = self._merged(
            _select_reports(_read_section(counts_table, _FIXED_REPORTS))
        )
        section = when(col("sender") == _NO_SHARD, _FIXED_TOTALS).otherwise(
            _FIXED_REPORTS
        )
        fixed_table = bucketing.store(
            merged_df.withColumn("section", section), shard, section_by="section"
        )
        counts_table.remove_section(_FIXED_REPORTS)
        fixed_totals = _read_section(fixed_table, _FIXED_TOTALS)
        fixed_reports = _read_section(fixed_table, _FIXED_REPORTS)

        root = None
        checkpoints = []
        n_sweeps = self._model.sweeps
        for sweep in range(n_sweeps):
            replies = ScratchTable(
                self._replies(fixed_totals, _select_reports(state), root, sweep)
            )
            root = self._root(replies.rows)
            resampled = bucketing.store(
                self._reseat(state, replies.rows, root, sweep), source_shard
            )
            for table in (*checkpoints, replies):
                table.remove()
            counts_table.remove_section(_FIRST_STATE)
            state, checkpoints = resampled.rows, [resampled]
        fixed_table.remove_section(_FIXED_TOTALS)

        replies = ScratchTable(
            self._replies(fixed_reports, _select_reports(state), root, n_sweeps)
        )
        fixed_table.remove()
        state = state.union(fixed_ngrams)
        root = self._root(replies.rows)
        weight_dfs = [self._key_weights(replies.rows.filter(shard == _NO_SHARD), root)]
        for shard_range in split_shard_range(range(n_shards)):
            first, last = shard_range[0], shard_range[-1]
            in_range = shard.between(first, last) | shard.between(
                n_shards + first, n_shards + last
            )
            weight_dfs.append(
                self._gains(state.filter(in_range), replies.rows.filter(in_range), root)
            )
        weights = ScratchTable(*weight_dfs).rows
        for table in (counts_table, *checkpoints, replies):
            table.remove()
        sizes = self._model.order, n_shards, shard_bytes, root.n_words, root.n_tokens
        return LanguageModel(weights, *sizes, log10(self._unknown(root)))

    def _count(self, texts: DataFrame, shard_bytes: int) -> DataFrame:
        """Build the initial state, pre-aggregating shard-sized text chunks before the shuffle."""
        order = self._model.order
        n_shards = self._n_shards

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, run_bytes=shard_bytes):
                ngrams = np.hstack(
                    [
                        build_token_columns(batch["text"], order)[0]
                        for batch in split_batches([chunk])
                    ]
                )
                ngram_keys, _ = compute_ngram_keys(list(ngrams))
                unique_idx, group_ids = distinct(ngram_keys[-1])
                shards = assign_shards(ngram_keys[1][unique_idx], n_shards)
                counts = np.bincount(group_ids)
                partial_counts = pack_by_shard(
                    shards,
                    grams=ngrams.take(unique_idx, 1),
                    counts=counts.astype(np.int32),
                )
                yield from partial_counts.to_batches()

        def merge_counts(rows: pa.Table) -> pa.Table:
            ngrams = unpack_column(rows, "grams", order)
            ngram_keys, _ = compute_ngram_keys(list(ngrams))
            unique_idx, group_ids = distinct(ngram_keys[-1])
            counts = bigram_counts = sum_by(
                group_ids, unpack_column(rows, "counts", dtype=np.int32).astype(int)
            )
            if order > 2:
                _, bigram_ids = distinct(ngram_keys[1][unique_idx])
                bigram_counts = sum_by(bigram_ids, counts)[bigram_ids]
            shards = rows["shard"][0].as_py() + n_shards * (bigram_counts == 1)
            # Cluster equal contexts together, which compresses much better.
            sort_idx = argsort_by_shard(ngrams[1][unique_idx] & 0xFFFF)
            merged = pack_by_shard(
                shards[sort_idx],
                grams=ngrams.take(unique_idx[sort_idx], 1),
                counts=counts[sort_idx],
            )
            return union_tables(*(self._state(row) for row in _split_rows(merged)))

        partitioned_df = repartition_by_shard(
            texts.mapInArrow(count_ngrams, _NGRAM_SCHEMA), n_shards
        )
        return partitioned_df.groupBy("shard").applyInArrow(merge_counts, _STATE_SCHEMA)

    def _is_fixed(self, row: pa.Table) -> bool:
        return row["shard"][0].as_py() >= self._n_shards

    def _shard(self, row: pa.Table) -> Shard:
        ngrams = unpack_column(row, "grams", self._model.order)
        counts = (
            np.ones_like(ngrams[0])
            if self._is_fixed(row)
            else unpack_column(row, "counts")
        )
        return Shard(self._model, ngrams, counts)

    def _seated(self, row: pa.Table) -> Shard:
        tables = (
            None
            if self._is_fixed(row)
            else _unpack_counts(row, "tables", self._model.chains)
        )
        return self._shard(row).seat(tables)

    def _seats(self, rows: pa.Table) -> Seats:
        return Seats(
            *np.split(_unpack_counts(rows, "seats", 2 * self._model.chains), 2)
        )

    def _received(self, shard: Shard, replies: pa.Table) -> Seats:
        """Align replies with the shard's keys. Replies omit keys and follow the report order."""
        reply_idx = np.empty(len(shard.keys), np.intp)
        reply_idx[argsort_by_shard(assign_shards(shard.keys, self._n_shards))] = (
            np.arange(len(reply_idx))
        )
        return self._seats(replies.sort_by("sender")).take(reply_idx)

    def _state(self, row: pa.Table, shard: Shard | None = None) -> pa.Table:
        """Serialize a shard to ``_STATE_SCHEMA``. Singletons omit counts and seats (always 1)."""
        if self._is_fixed(row):
            shard = self._shard(row)
            tables = seats = np.empty((0, len(shard.keys)))
            row = row.drop_columns("counts").append_column("counts", packed(tables))
        else:
            shard = shard or self._shard(row).seat(None)
            tables = shard.tables()
            seats = np.vstack(shard.totals())
        totals = {
            "keys": shard.keys,
            "uses": shard.uses(),
            "seats": seats.astype(_SEATING_DTYPE),
        }
        owner_shards = assign_shards(shard.keys, self._n_shards)
        sender = row["shard"].to_numpy()[0]
        ngrams = row.select(["shard", "grams", "counts"])
        seating = ngrams.append_column("tables", packed(tables.astype(_SEATING_DTYPE)))
        return union_tables(
            pack_by_shard(owner_shards, sender=sender, **totals), seating
        )

    def _per_keeper(self, func: Callable, reports: DataFrame, schema: str) -> DataFrame:
        return (
            repartition_by_shard(reports, self._n_shards)
            .groupBy("shard")
            .applyInArrow(func, schema)
        )

    def _merged(self, reports: DataFrame) -> DataFrame:
        """Group reports by owner shard and add a totals row to each, with sender ``_NO_SHARD``."""

        def add_totals_row(rows: pa.Table) -> pa.Table:
            keys = unpack_column(rows, "keys")
            unique_idx, group_ids = distinct(keys)
            totals = (
                keys[unique_idx],
                sum_by(group_ids, unpack_column(rows, "uses")),
                np.empty(0),
            )
            columns = [rows["shard"][:1], [_NO_SHARD], *map(packed, totals)]
            return union_tables(pa.table(columns, schema=rows.schema), rows)

        return self._per_keeper(add_totals_row, reports, _REPORT_SCHEMA)

    def _replies(
        self,
        stored_reports: DataFrame,
        reports: DataFrame,
        root: RootCounts | None,
        sweep: int,
    ) -> DataFrame:
        """Aggregate reports by key and return the global totals to each sender.

        Each owner shard also resamples its words in the root restaurant and emits a summary row
        with its share of the root totals and, after the last sweep, the totals of all its keys.
        ``stored_reports`` are already bucketed by owner shard.
        """
        model = self._model

        def build_replies(stored_rows: pa.Table, new_rows: pa.Table) -> pa.Table:
            rows = union_tables(stored_rows, new_rows).drop_columns(BUCKET_KEY)
            reported_keys = unpack_column(rows, "keys")
            partial_counts = unpack_column(rows, "uses")
            unique_idx, group_ids = distinct(reported_keys)
            lengths = (
                pc.binary_length(rows["keys"]).to_numpy() // reported_keys.itemsize
            )
            has_seats = np.repeat(
                pc.binary_length(rows["seats"]).to_numpy() > 0, lengths
            )
            keys = reported_keys[unique_idx]
            counts = sum_by(group_ids, partial_counts)
            seats = sum_by(
                group_ids[has_seats], np.vstack(self._seats(rows)), len(keys)
            )
            seats += sum_by(group_ids, partial_counts * ~has_seats)

            word_idx = np.flatnonzero(keys & 1 == 0)
            customers = seats[: model.chains].take(word_idx, 1)
            tables = model.root_tables(keys[word_idx], customers, root, sweep)
            seats[model.chains :, word_idx] = tables
            root_sums = [
                len(word_idx),
                counts[word_idx].sum(),
                *customers.sum(axis=1),
                *tables.sum(axis=1),
            ]

            seats, summary_slice = seats.astype(_SEATING_DTYPE), slice(
                None if sweep == model.sweeps else 0
            )
            totals = (
                packed(values[..., summary_slice]) for values in (keys, counts, seats)
            )
            summary = pa.table(
                [[_NO_SHARD], rows["shard"][:1], *totals], schema=rows.schema
            )
            senders = np.repeat(rows["sender"].to_numpy(), lengths)
            needs_reply = senders != _NO_SHARD
            owner_shard = rows["shard"].to_numpy()[0]
            replies = pack_by_shard(
                senders[needs_reply],
                sender=owner_shard,
                seats=seats.take(group_ids[needs_reply], 1),
            )
            return union_tables(
                summary.append_column("root", pa.array([root_sums])), replies
            )

        return per_shard(
            build_replies,
            stored_reports,
            reports,
            self._n_shards,
            _REPLY_SCHEMA,
            self._homes,
        )

    def _root(self, replies: DataFrame) -> RootCounts:
        sums = [F.sum(col("root")[i]) for i in range(2 + 2 * self._model.chains)]
        n_words, n_tokens, *seats = (value or 0 for value in replies.agg(*sums).first())
        return RootCounts(n_words, n_tokens, Seats(*np.reshape(seats, (2, -1, 1))))

    def _unknown(self, root: RootCounts) -> float:
        return self._model.back_off(root.seats).mean() * root.base

    def _with_totals(
        self, func: Callable, state: DataFrame, replies: DataFrame, schema: str
    ) -> DataFrame:
        """Call ``func`` with each shard's state row, restored ``Shard`` and global key totals."""

        def process_shard(row: pa.Table, shard_replies: pa.Table) -> pa.Table:
            shard = self._seated(row)
            return func(row, shard, self._received(shard, shard_replies))

        seating = state.filter(col("sender").isNull()).drop(
            "sender", "keys", "uses", "seats"
        )
        replies = replies.filter(col("shard") != _NO_SHARD).select(
            "shard", "sender", "seats"
        )
        return per_shard(
            process_shard, seating, replies, self._n_shards, schema, self._homes
        )

    def _reseat(
        self, state: DataFrame, replies: DataFrame, root: RootCounts, sweep: int
    ) -> DataFrame:
        def resample_shard(row: pa.Table, shard: Shard, totals: Seats) -> pa.Table:
            shard.reseat(totals, root, sweep)
            return self._state(row, shard)

        return self._with_totals(resample_shard, state, replies, _STATE_SCHEMA)

    def _gains(
        self, state: DataFrame, replies: DataFrame, root: RootCounts
    ) -> DataFrame:
        """Compute the n-gram weights."""

        def compute_weights(_: pa.Table, shard: Shard, totals: Seats) -> pa.Table:
            keys, counts, gains = shard.gains(totals, root)
            return build_weight_rows(
                keys, gains, counts, False, root.n_tokens, self._n_shards
            )

        return self._with_totals(compute_weights, state, replies, WEIGHT_SCHEMA)

    def _key_weights(self, summaries: DataFrame, root: RootCounts) -> DataFrame:
        """Compute unigram weights (relative to the unknown word) and backoff weights."""
        model = self._model
        sizes = (root.n_tokens, self._n_shards)

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(
                _split_rows(pa.table(batch)) for batch in batches
            ):
                keys = unpack_column(row, "keys")
                counts = unpack_column(row, "uses")
                seats = self._seats(row)
                word_idx = np.flatnonzero(keys & 1 == 0)
                odds = model.back_off(seats).mean(axis=0)
                word_probs = model.predictive(
                    seats.take(word_idx), root.seats, root.base
                )
                odds[word_idx] = word_probs.mean(axis=0) / self._unknown(root)
                # The keys of a word and of its one-word context differ only in the lowest bit.
                _, group_ids = distinct(keys & -2)
                weights = sum_by(group_ids, np.log10(odds))[group_ids]
                unpaired_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] == 1)
                for idx, are_words in ((word_idx, True), (unpaired_idx, False)):
                    rows = build_weight_rows(
                        keys[idx], weights[idx], counts[idx], are_words, *sizes
                    )
                    yield from rows.to_batches()

        return summaries.mapInArrow(compute_weights, WEIGHT_SCHEMA)


def _read_section(table: ScratchTable, section: int) -> DataFrame:
    return table.rows.filter(col("section") == section).drop("section")


def _select_reports(state: DataFrame) -> DataFrame:
    return state.filter(col("sender").isNotNull()).drop(
        "grams", "counts", "tables", BUCKET_KEY
    )


def _unpack_counts(rows: pa.Table, name: str, width: int) -> np.ndarray:
    return unpack_column(rows, name, width, _SEATING_DTYPE).astype(np.int64, order="C")


def _split_rows(table: pa.Table) -> list[pa.Table]:
    return [table.slice(i, 1) for i in range(len(table))]
