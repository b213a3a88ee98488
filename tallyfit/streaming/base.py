"""Shared streaming utilities: file sources, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.functions.vectors import array_literal
from tallyfit.session import bind_to_session, clone_session
from tallyfit.sources import storage
from tallyfit.sources.tables import SCHEMAS
from tallyfit.sources.versioned import VersionedTable

# For state bounded at about a thousand rows regardless of input size. Only partial aggregates are
# shuffled, and each extra partition would add a few checkpoint files per batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "1"}

# For state that grows with the input: store it on disk and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MICROSECONDS_PER_DAY = 86_400 * 10**6

# On a local file system, the default checkpoint file manager can spawn a process per file rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and results under ``folder``."""

    # Table names that define the input stream schemas, in the argument order of ``start``.
    INPUTS: tuple[str, ...]

    # Session settings that apply only to this query.
    SETTINGS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def result(self) -> DataFrame:
        """Return the results committed so far."""
        return self._table("result").read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_settings = (
            _LOCAL_CHECKPOINT_SETTINGS
            if storage.is_local_filesystem(self.spark, self.folder)
            else {}
        )
        session = clone_session(self.spark, {**checkpoint_settings, **self.SETTINGS})
        writer = self._writer(
            *(bind_to_session(stream, session) for stream in streams)
        ).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def _table(self, name: str, **table_options: Any) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", **table_options)

    def _publish(
        self,
        aggregate: DataFrame,
        output_mode: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataStreamWriter:
        """Build a writer that overwrites the result with ``transform`` applied to each batch."""
        result_table = self._table("result")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if is_pending(result_table, batch_id):
                result_table.replace(transform(batch), progress=batch_id)
            else:
                # Spark commits the batch's state only if all its rows are consumed.
                batch.write.format("noop").mode("append").save()

        return aggregate.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def is_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a batch is still uncommitted. Spark may replay the last batch on restart."""
    last_batch_id = table.progress()
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.folder} is ahead of the checkpoint, which must have been lost"
        )
    return last_batch_id != batch_id


def append_once(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if it is already committed."""
    if is_pending(table, batch_id):
        table.append(df, progress=batch_id)


def to_utc_day(microseconds: Column) -> Column:
    """Convert epoch microseconds to the UTC epoch ``day`` used to partition archives."""
    return floor(microseconds / _MICROSECONDS_PER_DAY).cast("int").alias("day")


def read_archive_window(
    archive: VersionedTable, batch: DataFrame, reach_days: int = 0
) -> DataFrame:
    """Read archive partitions within ``reach_days`` of any day in the batch, pruning the rest."""
    batch_days = [day for (day,) in batch.select("day").distinct().collect()]
    window_days = {
        day + offset
        for day in batch_days
        for offset in range(-reach_days, reach_days + 1)
    }
    return archive.read().filter(
        array_contains(array_literal(window_days, "int"), col("day"))
    )
