"""Streaming jobs that incrementally update price statistics from listings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.dates import to_microseconds, utc_date
from tallyfit.functions.parsing import prevent_inlining, parse_decimal
from tallyfit.operators import moments
from tallyfit.session import cached
from tallyfit.sources.listings import price_statistics, filter_valid_prices
from tallyfit.streaming.base import (
    StreamJob,
    append_once,
    read_archive_window,
    to_utc_day,
)

LATENESS_THRESHOLD = timedelta(hours=48)

_ROOM_KEYS = ["district", "room_type"]
_DAY_KEYS = ["observed_day", "district"]

# The 64-bit digest only needs to distinguish rows of one listing received in the same microsecond.
_DEDUP_KEYS = ["at", "listing_id", "digest"]


class PriceMoments(StreamJob):
    """Maintains the running count, mean and variance of prices per district and room type.

    Each batch appends partial aggregates for its own groups, which are merged on read.
    """

    INPUTS = ("listings",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._groups = self._table(
            "result", fold=lambda df: moments.merge_summaries(df, _ROOM_KEYS)
        )

    def _writer(self, listings: DataFrame) -> DataStreamWriter:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            append_once(
                self._groups, moments.summarize(batch, "price", _ROOM_KEYS), batch_id
            )

        return (
            filter_valid_prices(listings)
            .select(*_ROOM_KEYS, "price")
            .writeStream.foreachBatch(write_batch)
        )

    def result(self) -> DataFrame:
        return self._groups.read().select(*_ROOM_KEYS, *price_statistics())


class DailyPrices(StreamJob):
    """Maintains price statistics per UTC observation date and district.

    Redelivered rows are deduplicated on all columns. A row received more than ``late_after`` after
    it was observed is counted as late, excluded from the statistics and stored in a separate table.

    No watermark is used, as it would drop out-of-order rows and delay output for the latest days.
    Instead, daily aggregates are merged in the result table, and rows are deduplicated against an
    archive of row hashes. Duplicates have the same ``received_at``, so each batch reads only the
    archive partitions for the days on which its rows were received.
    """

    INPUTS = ("listings",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = LATENESS_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._late_after = to_microseconds(late_after)
        self._days = self._table(
            "days", fold=lambda df: moments.merge_summaries(df, _DAY_KEYS, ["n_late"])
        )
        self._late = self._table("late")
        self._seen = self._table("seen", partition_by=["day"])

    def _writer(self, listings: DataFrame) -> DataStreamWriter:
        received_micros = unix_micros("received_at")
        is_late = received_micros - unix_micros("observed_at") > self._late_after
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        digest = xxhash64(*listings.columns, *map(isnull, listings.columns))
        observations = listings.filter(col("observed_at").isNotNull()).select(
            received_micros.alias("at"),
            to_utc_day(received_micros),
            "listing_id",
            digest.alias("digest"),
            utc_date(col("observed_at")).alias("observed_day"),
            "district",
            when(is_late, struct(*listings.columns)).alias("late_row"),
            prevent_inlining(parse_decimal(col("price"))).alias("amount"),
        )
        return observations.filter(col("amount").isNotNull()).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        deduped = batch.distinct()
        if self._seen.exists():
            deduped = deduped.join(
                read_archive_window(self._seen, batch), _DEDUP_KEYS, "left_anti"
            )
        # Commit the archive last so that a replayed batch is never deduplicated against itself.
        with cached(deduped):
            append_once(self._days, self._daily_summaries(deduped), batch_id)
            late_listings = deduped.filter(col("late_row").isNotNull()).select(
                "late_row.*"
            )
            append_once(self._late, late_listings, batch_id)
            append_once(self._seen, deduped.select(*_DEDUP_KEYS, "day"), batch_id)

    @staticmethod
    def _daily_summaries(deduped: DataFrame) -> DataFrame:
        return (
            deduped.withColumn("amount", when(col("late_row").isNull(), col("amount")))
            .groupBy(_DAY_KEYS)
            .agg(
                count("late_row").alias("n_late"), *moments.summary_aggregates("amount")
            )
        )

    def result(self) -> DataFrame:
        return self._days.read().select(*_DAY_KEYS, "n_late", *price_statistics())

    def late_rows(self) -> DataFrame:
        """Return the late-arriving listings with their original columns and values."""
        return self._late.read()
