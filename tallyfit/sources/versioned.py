"""Parquet tables with atomic commits, for upserts and streaming sinks.

A plain Parquet folder cannot be overwritten by a query that reads it, and an interrupted job
leaves it inconsistent. Here Spark writes each change to a new subfolder (a part), and a small
commit file then atomically publishes both the data and the job's progress.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfit.sources import storage

# Compaction threshold: this many parts of one generation are merged into one part of the next.
PARTS_PER_MERGE = 8


class VersionedTable:
    """A table in ``folder`` that supports a single writer and concurrent readers.

    Parts are partitioned by ``partition_by``, which enables partition pruning on those columns.
    ``fold`` is a merge-on-read function that combines rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._fold = fold
        self.folder = folder.rstrip("/")
        self._version = 0
        self._commit: dict[str, Any] = {"parts": {}, "schema": None, "progress": None}
        self._written: list[storage.ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._latest()["parts"])

    def progress(self) -> Any:
        """Return the progress marker recorded in the latest commit, or None."""
        return self._latest()["progress"]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        commit = self._latest()
        if not commit["parts"]:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        return self._fold(self._read_parts(list(commit["parts"])))

    def append(self, df: DataFrame, progress: Any = None) -> None:
        """Append rows and record ``progress`` (any JSON value) in the same commit.

        Existing files are compacted only when a generation is full, so the number of parts and
        the write amplification both grow logarithmically with the number of appends.
        """
        parts, generation = dict(self._latest()["parts"]), 0
        while (
            len(to_compact := [x for x in parts if parts[x] == generation])
            == PARTS_PER_MERGE - 1
        ):
            df = self._fold(df.unionByName(self._read_parts(to_compact)))
            parts = {name: parts[name] for name in parts if name not in to_compact}
            generation += 1
        self._write(
            df.hint("rebalance", *self._partition_by), parts, progress, generation
        )

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Appends never rewrite this base part. ``replace(read(), progress())`` fully compacts a table.
        """
        self._write(df, {}, progress, generation=None)

    def unused_parts(self) -> list[str]:
        """List part folders not in the latest commit. Their owner may delete them between runs."""
        names = storage.list_names(self._spark, self.folder)
        active = self._latest()["parts"]
        return [
            f"{self.folder}/{x}"
            for x in names
            if x.startswith("rows-") and x not in active
        ]

    def _read_parts(self, names: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._commit["schema"])
        reader = self._spark.read.schema(schema)
        paths = [f"{self.folder}/{x}" for x in names]
        if not self._commit.get("is_partitioned"):
            return reader.parquet(*paths)
        parts = (reader.parquet(path).select(schema.names) for path in paths)
        return reduce(DataFrame.union, parts)

    def _write(
        self,
        df: DataFrame,
        retained: dict[str, int | None],
        progress: Any,
        generation: int | None,
    ) -> None:
        """Write and commit a new part, retaining the previous version for in-flight readers.

        Older parts are deleted only if this instance wrote them, never those from earlier runs.
        """
        previous_parts = self._latest()["parts"]
        expired_parts = [
            part for part in self._written if part.name not in previous_parts
        ]
        part = storage.ManagedFolder(self._spark, self.folder, "rows")
        df.write.partitionBy(*self._partition_by).parquet(part.path)
        self._written.append(part)
        commit = {
            "parts": {**retained, part.name: generation},
            "schema": df.schema.jsonValue(),
            "is_partitioned": bool(self._partition_by),
            "progress": progress,
        }
        storage.create_text(
            self._spark, self._commit_path(self._version + 1), json.dumps(commit)
        )
        for part in expired_parts:
            part.remove()
            self._written.remove(part)

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _latest(self) -> dict[str, Any]:
        # Versions are consecutive, so exponential search finds the latest without listing them all.
        version, step = self._version, 1
        while step:
            if storage.exists(self._spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version:
            self._commit = json.loads(
                storage.read_text(self._spark, self._commit_path(version))
            )
            self._version = version
        return self._commit
