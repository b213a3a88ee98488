"""Hadoop FileSystem utilities and temporary tables in shared scratch storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import bind_to_session, clone_session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITER_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let each task write several partitions concurrently to avoid sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}
# Scratch rows may contain large arrays, so use small row groups to limit the read batch size.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_local_scratch: str | None = None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A uniquely named folder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._hadoop_path = _get_fs_and_path(spark, self.path)

    def full_path(self) -> str:
        """Return the qualified path, as the catalog resolves relative paths in the warehouse."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_child(self, name: str) -> None:
        """Delete the named file or subfolder, if it exists."""
        for status in self._file_system.listStatus(self._hadoop_path):
            if status.getPath().getName() == name:
                self._file_system.delete(status.getPath(), True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)


def use_local_scratch(folder: str) -> None:
    """Choose where single-machine sessions without ``spark.checkpoint.dir`` keep scratch data."""
    global _local_scratch
    _local_scratch = folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It gets a new folder that is removed
    when the application ends, in its warehouse unless ``use_local_scratch`` chose another place.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        parent = _local_scratch or spark.conf.get("spark.sql.warehouse.dir")
        folder = ManagedFolder(spark, parent, "scratch")
        folder.remove_on_exit()
        root = folder.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    folder = ManagedFolder(spark, get_scratch_root(spark), prefix)
    folder.remove_on_exit()
    return folder.path


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """A temporary Parquet table in shared storage, built by appending DataFrames sequentially.

    Unlike a checkpoint, it supports column pruning, has size statistics and can be deleted early.
    Each DataFrame's shuffle files are cleaned up as soon as it is written. ``section_by`` names a
    low-cardinality integer partition column; each partition can be read and deleted independently.
    """

    def __init__(self, *parts: DataFrame, section_by: str | None = None):
        spark = parts[0].sparkSession
        self._section_by = section_by
        self._folder = ManagedFolder(spark, get_scratch_root(spark), "table")
        self._folder.remove_on_exit()
        write_session = clone_session(spark, _WRITER_SETTINGS)
        for df in parts:
            writer = bind_to_session(df, write_session).write.options(
                **_SCRATCH_OPTIONS
            )
            writer.parquet(self._folder.path, mode="append", partitionBy=section_by)
        self.rows = spark.read.schema(parts[0].schema).parquet(self._folder.path)

    def remove(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self._folder.remove()

    def remove_section(self, partition_value: int) -> None:
        """Delete one partition's files. Later reads of ``rows`` must filter that partition out."""
        self._folder.remove_child(f"{self._section_by}={partition_value:d}")


class BucketedTable(ScratchTable):
    """A scratch table hashed into ``n_buckets`` by ``key``, so grouping by it avoids a shuffle.

    Each task writes one file per bucket in its data, so a task should span few buckets. Bucketing
    requires a catalog table, so the table is registered only until it is written and loaded.
    """

    def __init__(
        self, df: DataFrame, key: str, n_buckets: int, section_by: str | None = None
    ):
        spark = df.sparkSession
        self._section_by = section_by
        self._folder = ManagedFolder(spark, get_scratch_root(spark), "table")
        self._folder.remove_on_exit()
        name = self._folder.name.replace("-", "_")
        path = self._folder.full_path()
        write_session = clone_session(
            spark, _WRITER_SETTINGS | _PARTITION_DISCOVERY_SETTINGS
        )
        writer = bind_to_session(df, write_session).write.options(
            path=path, **_SCRATCH_OPTIONS
        )
        try:
            writer.bucketBy(n_buckets, key).saveAsTable(
                name, "parquet", partitionBy=section_by
            )
            self.rows = bind_to_session(write_session.table(name), spark)
        finally:
            write_session.sql(f"DROP TABLE IF EXISTS {name}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table that is deleted on application exit."""
    return ScratchTable(df).rows
