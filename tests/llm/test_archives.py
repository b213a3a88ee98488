"""Tests for archives written by tallyfit and zipfile. All records, even corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from tallyfit.llm import archives, queries, warc, zip_directory
from tallyfit.llm.queries_sql import ARCHIVED_PAYLOADS
from tests.llm.corpus import LONG_TEXT, pages
from tests.support import assert_matches_sql, assert_rows_equal


def _make_warc_resource(uri):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {uri}\r\nContent-Length: 9"
    return f"{header}\r\n\r\n\r\n\r\nWARC/\r\n\r\n".encode()


def _make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, (content, compression) in members.items():
            zip_file.writestr(name, content, compression)
    return buffer.getvalue()


def test_archive_round_trip_preserves_payloads(spark, tables):
    assert_matches_sql(
        queries.archive_round_trip(spark, tables), ARCHIVED_PAYLOADS, tables
    )


def test_handles_edge_case_pages_revisits_and_point_lookups(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (5, "http://a.test/", large_html),
        (-3, None, large_html),
        (9, "http://b.test/\r\nX: é", large_html),
    ]
    rows += [
        (1, "", small_html),
        (2, "", small_html),
        (3, "", None),
        (4, "", ""),
        rows[0],
        rows[1],
    ]
    rows += [(6, "http://long.test/", LONG_TEXT), (7, "", "\r\n\r\nWARC/1.1\r\n\x00")]
    output_dir = tmp_path / "with space"
    pages_df = pages(spark, [*rows, (None, "", large_html)]).coalesce(2)
    packages_df = archives.write_packages(pages_df, str(output_dir), package_bytes=900)
    assert packages_df.count() > 2
    for path in output_dir.iterdir():
        assert zipfile.ZipFile(path).testzip() is None

    locations_df = archives.locate_records(packages_df.union(packages_df))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_duplicate = page_id in (5, 9)
        record_metadata = ("revisit", -3) if is_duplicate else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_metadata,
            )
        )
    assert_rows_equal(
        archives.summarize_payloads(archives.read_records(locations_df, 500)), expected
    )

    (record,) = archives.read_records(
        locations_df.filter("url = 'http://long.test/'")
    ).collect()
    assert record.payload == LONG_TEXT.encode() and record.http_head.startswith(
        "HTTP/1.1 200"
    )


def test_empty_input_round_trips_to_empty_result(spark, tmp_path):
    locations_df = archives.locate_records(
        archives.write_packages(pages(spark, []), str(tmp_path))
    )
    assert (
        archives.summarize_payloads(archives.read_records(locations_df)).collect() == []
    )


def test_locates_records_with_partial_or_missing_index(spark, tmp_path):
    first, second, third = (gzip.compress(_make_warc_resource(uri)) for uri in "abc")
    entry = (
        f'"filename": "x.warc.gz", "offset": "{len(first)}", "length": "{len(second)}"'
    )
    index = f'!meta 0 {{"format": "cdxj"}}\nb 0 {{"url": "b", {entry}}}\n'
    members = {
        "readme.txt": (b"not a record", zipfile.ZIP_DEFLATED),
        "archive/x.warc.gz": (first + second + third, zipfile.ZIP_STORED),
        "archive/plain.warc": (
            _make_warc_resource("d") + _make_warc_resource("e"),
            zipfile.ZIP_STORED,
        ),
        "indexes/index.cdx.gz": (gzip.compress(index.encode()), zipfile.ZIP_STORED),
    }
    (tmp_path / "other.wacz").write_bytes(_make_zip(members))
    locations_df = archives.locate_records(archives.list_packages(spark, str(tmp_path)))
    assert_rows_equal(locations_df.select("url"), [("b",), *[(None,)] * 3])
    records_df = archives.read_records(locations_df).select(
        "url", "record_type", "payload"
    )
    assert_rows_equal(
        records_df, [(uri, "resource", b"\r\n\r\nWARC/") for uri in "abcde"]
    )


def test_rejects_deflated_warc_member(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        _make_zip({"x.warc": (_make_warc_resource("a"), zipfile.ZIP_DEFLATED)})
    )
    with pytest.raises(Exception, match="a.zip: member x.warc is not stored"):
        archives.locate_records(archives.list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 150, 0])
def test_locates_members_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a": b"x" * 200, "näme": b"PK\x01\x02", "empty": b""}
    members = {
        name: (content, zipfile.ZIP_STORED) for name, content in contents.items()
    }
    data = _make_zip(
        members, comment=b"PK\x05\x06 only looks like the end record of the file"
    )
    assert (b"PK\x06\x06" in data) == (limit <= 150)
    parsed_members = zip_directory.read_members(pa.BufferReader(data))
    assert {
        x.name: data[x.offset : x.offset + x.length] for x in parsed_members
    } == contents


def test_rejects_corrupt_zip_and_warc_data():
    valid_zip = _make_zip({"a": (b"x", zipfile.ZIP_STORED)})
    for data in (b"", valid_zip[:-1], valid_zip.replace(b"PK\x01\x02", b"PK??")):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.read_members(pa.BufferReader(data)))
    for data in (b"HTTP/1.1", _make_warc_resource("a")[:-8]):
        with pytest.raises(ValueError, match="WARC record"):
            list(warc.parse_records(io.BytesIO(data)))
