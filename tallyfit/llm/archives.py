"""Read and write web archives packaged as ZIP files with ZIP_STORED WARC members and CDXJ indexes.

Tasks access packages through ``pyarrow.fs``, so any shared storage it supports can be used.
"""

import gzip
import io
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, nullif, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm import warc, zip_directory
from tallyfit.llm.words import decode_texts, split_batches
from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.session import repartition_for_parallelism
from tallyfit.sources.storage import qualify_path, materialize

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")
_READ_BYTES = 2**20
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 10_000

_PACKAGE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["path", *warc.Record._fields], pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Write a record per page to packages in ``output_dir``; return ``path`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the
    response record and the others get revisit records. Null html becomes an empty payload and a
    missing URL becomes ``about:blank``. Rows with a null id are dropped; duplicate rows are kept.

    Each task attempt writes to unique file names, and the result lists only the attempts Spark
    accepted. Keep that list: the directory may also contain orphaned files from lost executors.
    """
    date = (date or datetime.now(UTC)).astimezone(UTC)
    output_dir = qualify_path(pages.sparkSession, output_dir)
    payloads = repartition_for_parallelism(
        pages.where(col("page_id").isNotNull()).select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            coalesce(col("html").cast("string"), lit(""))
            .cast("binary")
            .alias("payload"),
        )
    ).withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
    rows = payloads.join(
        prepare_lookup_table(originals.where("n > 1")), "digest", "left"
    ).select(
        "page_id", "url", "payload", nullif("original", "page_id").alias("revisits")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _compress_records(batch, date)
            for batch in split_batches(batches, "payload")
        )
        for first in records:
            path = f"{output_dir}/pages-{uuid.uuid4().hex}.zip"
            n_records = _write_package(
                path, chain([first], records), date, package_bytes
            )
            yield pa.record_batch([[path], [n_records]], schema=_PACKAGE_SCHEMA)

    return materialize(
        rows.mapInArrow(write_partition, from_arrow_schema(_PACKAGE_SCHEMA))
    )


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` of every ``.zip`` and ``.wacz`` file in a directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{zip,wacz}")
        .load(input_dir)
    )
    return files.select(col("_metadata.file_path").alias("path"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``offset``, ``length`` and ``url`` of the records in each package ``path``.

    Only ZIP directories and indexes are read. Each unindexed region, up to a whole member, is
    returned as one range with a null URL, so no record is missed. Null and duplicate paths are
    ignored. WARC members with ZIP-level compression do not support range reads and are rejected.
    """

    def locate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open_package(path) as file:
                    yield from _batch_rows(
                        ((path, *location) for location in _iter_record_ranges(file)),
                        _RANGE_SCHEMA,
                    )

    n_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = (
        packages.select("path").dropna().repartition(n_partitions, "path").distinct()
    )
    return paths.mapInArrow(locate_ranges, from_arrow_schema(_RANGE_SCHEMA))


def read_records(locations: DataFrame, split_bytes: int = 256 * 2**10) -> DataFrame:
    """Read ``path`` and the ``warc.Record`` fields for any subset of ``locate_records`` output.

    Adjacent records are merged into range reads of about ``split_bytes`` and distributed across
    all tasks, so even a single large package is read in parallel. Corrupt data fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for path, ranges in groupby(rows, lambda row: row[0]):
            with _open_package(path) as file:
                streams = (
                    _RangeReader(file, *span).unpacked()
                    for span in _merge_ranges(ranges)
                )
                records = chain.from_iterable(map(warc.parse_records, streams))
                yield from _batch_rows(
                    ((path, *record) for record in records), _RECORD_SCHEMA
                )

    n_partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = locations.select("path", "offset", "length")
    partitioned = ranges.repartition(
        n_partitions, "path", floor(col("offset") / split_bytes)
    )
    sorted_ranges = partitioned.sortWithinPartitions("path", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and SHA-256 are computed from the bytes read. A revisit takes both from the response it
    references, whose page id is ``refers_to``; all are null if that response is not in ``records``.
    """
    payload_cols = ("payload_bytes", "payload_digest")
    summaries = materialize(
        records.select(
            "page_id",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to_id",
        )
    )
    responses = summaries.where("record_type = 'response'")
    revisits = summaries.where("record_type = 'revisit'").drop(*payload_cols)
    originals = responses.select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    referenced_ids = revisits.select("refers_to_id").distinct()
    originals = originals.join(
        referenced_ids, "refers_to_id", "left_semi"
    ).dropDuplicates(["refers_to_id"])
    resolved = revisits.join(prepare_lookup_table(originals), "refers_to_id", "left")
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", *payload_cols, "record_type", "refers_to")


def _compress_records(
    batch: pa.RecordBatch, date: datetime
) -> Iterator[tuple[str, bytes]]:
    """Yield each row's URL and WARC record, gzipped individually to allow random access."""
    ids, payloads, revisits = (
        batch[name].to_pylist() for name in ("page_id", "payload", "revisits")
    )
    for page in zip(ids, decode_texts(batch["url"]), payloads, revisits):
        yield page[1], gzip.compress(
            warc.format_record(*page, date), compresslevel=1, mtime=0
        )


def _write_package(
    path: str, records: Iterator[tuple[str, bytes]], date: datetime, package_bytes: int
) -> int:
    """Write records until the package reaches ``package_bytes``; return the number written."""
    file_system, fs_path = fs.FileSystem.from_uri(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    member_name = posixpath.basename(_WARC_MEMBER)
    index = []
    offset = 0
    with (
        file_system.open_output_stream(
            fs_path, compression=None, buffer_size=_READ_BYTES
        ) as output,
        zipfile.ZipFile(output, "w") as package,
    ):
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for url, record in records:
                member.write(record)
                index.append(
                    warc.format_index_line(url, date, member_name, offset, len(record))
                )
                offset += len(record)
                if offset >= package_bytes:
                    break
        package.writestr(_INDEX_MEMBER, "".join(sorted(index)), zipfile.ZIP_DEFLATED)
    return len(index)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = fs.FileSystem.from_uri(path)
    with file_system.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"cannot read {path}: {error}") from error


class _RangeReader(io.RawIOBase):
    """A read-only stream over a byte range of a file."""

    def __init__(self, file: pa.NativeFile, offset: int, length: int):
        self._file = file
        self._at = offset
        self._end = offset + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._file.read_at(min(len(buffer), self._end - self._at), self._at)
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def unpacked(self) -> BinaryIO:
        """Return a buffered stream over the range, decompressing it if it is gzipped."""
        stream = io.BufferedReader(self, max(min(self._end - self._at, _READ_BYTES), 2))
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        return (
            io.BufferedReader(pa.CompressedInputStream(stream, "gzip"))
            if is_gzip
            else stream
        )


def _open_index(file: pa.NativeFile, member: zip_directory.Member) -> BinaryIO:
    if member.method == zip_directory.DEFLATED:
        data = zlib.decompress(
            file.read_at(member.length, member.offset), -zlib.MAX_WBITS
        )
        return _RangeReader(pa.BufferReader(data), 0, len(data)).unpacked()
    if member.method == zip_directory.STORED:
        return _RangeReader(file, member.offset, member.length).unpacked()
    return io.BytesIO()


def _iter_record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    """Yield byte ranges that cover each WARC member of a package without gaps or overlaps."""
    members = list(zip_directory.read_members(file))
    index_by_member: dict[str, dict[int, tuple[int, str | None]]] = {}
    for member in members:
        if member.name.endswith(_INDEX_SUFFIXES):
            entries = filter(
                None, map(warc.parse_index_line, _open_index(file, member))
            )
            for name, offset, length, url in entries:
                index_by_member.setdefault(posixpath.basename(name), {})[offset] = (
                    length,
                    url,
                )

    for member in members:
        if not member.name.endswith(_WARC_SUFFIXES):
            continue
        if member.method != zip_directory.STORED:
            raise ValueError(f"member {member.name} is not stored as it is")
        prev_end = 0
        entries = sorted(
            index_by_member.get(posixpath.basename(member.name), {}).items()
        )
        for offset, (length, url) in [*entries, (member.length, (0, None))]:
            if offset < prev_end:
                raise ValueError(f"the index does not fit member {member.name}")
            if offset > prev_end:
                yield member.offset + prev_end, offset - prev_end, None
            if length:
                yield member.offset + offset, length, url
            prev_end = offset + length


def _merge_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Merge sorted ranges that are adjacent or overlap, yielding ``(offset, length)``."""
    start = end = 0
    for _, offset, length in ranges:
        if offset > end:
            if end > start:
                yield start, end - start
            start = offset
        end = max(end, offset + length)
    yield start, end - start


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-limited batches, assuming only the last field can be large."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1] or "")
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
