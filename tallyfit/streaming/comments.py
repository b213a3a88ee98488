"""Streaming jobs that update IDF weights and join comments with their labels."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.dates import to_microseconds
from tallyfit.ml import text
from tallyfit.session import cached
from tallyfit.sources import comment_files
from tallyfit.sources.tables import LABELS
from tallyfit.streaming.base import (
    SMALL_STATE_SETTINGS,
    StreamJob,
    append_once,
    read_archive_window,
    to_utc_day,
)

# Inclusive bounds on a label's timestamp relative to its comment's timestamp.
MIN_LABEL_DELAY = timedelta(hours=-1)
MAX_LABEL_DELAY = timedelta(days=7)


class IdfRefresh(StreamJob):
    """Maintains document frequency and IDF per hash bucket. The state is one counter per bucket."""

    INPUTS = ("comments_train",)
    SETTINGS = SMALL_STATE_SETTINGS

    def _writer(self, comments: DataFrame) -> DataStreamWriter:
        hashed = text.build_hashing_tf().transform(
            text.WordTokenizer().transform(comments)
        )
        return self._publish(
            text.compute_document_frequencies(hashed), "complete", self._weights
        )

    def _weights(self, doc_frequencies: DataFrame) -> DataFrame:
        counts = text.DocumentFrequencies.collect(doc_frequencies, text.N_BUCKETS)
        n_comments = lit(counts.n_documents).cast("bigint")
        return (
            counts.to_table(self.spark).withColumn("n_comments", n_comments).coalesce(1)
        )


class LabelJoin(StreamJob):
    """Joins comments with scored labels timestamped from an hour before to a week after posting.

    Either side may arrive first, and the other arbitrarily late. A stream-stream join would need
    either a watermark, which drops late matches, or unbounded state, so past rows are stored in a
    Parquet archive instead. Each batch reads only the day partitions that its timestamps can match.
    The joins are batch joins, so Spark can use broadcast or skew join optimizations for hot keys.
    """

    INPUTS = ("comments_test", "comments_test_labels")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pairs = self._table("result")
        self._archive = self._table("archive", partition_by=["day"])
        self._earliest = to_microseconds(MIN_LABEL_DELAY)
        self._latest = to_microseconds(MAX_LABEL_DELAY)

    def _writer(self, comments: DataFrame, labels: DataFrame) -> DataStreamWriter:
        def to_events(
            df: DataFrame, is_comment: bool, time_col: str, *payload_cols: str
        ) -> DataFrame:
            comment_flag = lit(is_comment).alias("is_comment")
            micros = unix_micros(time_col).alias("at")
            return df.filter(col(time_col).isNotNull()).select(
                "id", comment_flag, micros, *payload_cols
            )

        scored_labels = comment_files.scored(comment_files.with_integer_labels(labels))
        events = to_events(comments, True, "posted_at", "comment_text").unionByName(
            to_events(scored_labels, False, "labelled_at", *LABELS),
            allowMissingColumns=True,
        )
        return events.select("*", to_utc_day(col("at"))).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the archive last so that a replayed batch never joins with its own archived rows.
        with cached(batch):
            append_once(self._pairs, self._new_pairs(batch), batch_id)
            append_once(self._archive, batch, batch_id)

    def _new_pairs(self, batch: DataFrame) -> DataFrame:
        if not self._archive.exists():
            return self._match(batch, batch)
        max_gap = max(-MIN_LABEL_DELAY, MAX_LABEL_DELAY)
        archived = read_archive_window(
            self._archive, batch, math.ceil(max_gap / timedelta(days=1))
        )
        return self._match(batch, batch.unionByName(archived)).unionByName(
            self._match(archived, batch)
        )

    def _match(self, comment_source: DataFrame, label_source: DataFrame) -> DataFrame:
        comments = comment_source.filter("is_comment").select(
            "id", "comment_text", col("at").alias("posted")
        )
        labels = label_source.filter("NOT is_comment").select("id", "at", *LABELS)
        return (
            comments.join(labels, "id")
            .filter((col("at") - col("posted")).between(self._earliest, self._latest))
            .select("id", "comment_text", *LABELS)
        )
