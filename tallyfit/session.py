"""SparkSession setup for the CLI, and helpers for caching, partitioning and concurrency."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# No result depends on these settings; any session can be passed to the library.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column call doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On-disk bytes per task: the minimum that justifies the task overhead, and the size at which a
# scan is balanced without repartitioning.
_MIN_PARTITION_BYTES = 128 * 2**10
_TARGET_PARTITION_BYTES = 8 * 2**20

A = TypeVar("A")
B = TypeVar("B")


def build_session(
    app_name: str = "tallyfit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if initial_conf.get(name) != value:
            # The config may include application-level settings, which cannot be set per session.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
    for name, value in settings.items():
        new_session.conf.set(name, value)
    return new_session


def bind_to_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a batch or streaming DataFrame to ``spark`` so it runs with that session's config."""
    view_name = f"frame_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_for_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a medium-sized input across the available cores before CPU-heavy work.

    Such inputs have too few Parquet row groups to use every core. Small inputs are not worth a
    shuffle, and large ones already have enough partitions.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(n_cores, n_bytes // _MIN_PARTITION_BYTES)
    if n_bytes >= n_cores * _TARGET_PARTITION_BYTES or n_tasks <= max(
        1, len(frame.inputFiles())
    ):
        return frame
    return frame.repartition(n_tasks)


def map_concurrently(
    spark: SparkSession, action: Callable[[A], B], arguments: Iterable[A]
) -> list[B]:
    """Run a few independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
