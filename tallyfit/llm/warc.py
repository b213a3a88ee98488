"""Serialize and parse WARC 1.1 records and their CDXJ index lines."""

import hashlib
import json
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Only records written by ``format_record`` have a ``page_id``."""

    record_type: str | None
    record_id: str | None
    refers_to_id: str | None
    page_id: int | None
    url: str | None
    date: str | None
    declared_digest: str | None
    http_head: str | None
    payload: bytes


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: datetime,
) -> bytes:
    """Serialize a response record, or a revisit without payload if ``original_page_id`` is set."""
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if original_page_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_page_id),
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def format_index_line(
    url: str | None, date: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ index line, with the host labels reversed in its sort key."""
    target_uri = _encode_target_uri(url)
    host, _, path = target_uri.lower().split("://", 1)[-1].partition("/")
    entry = {
        "url": target_uri,
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(host.split('.')[::-1])})/{path} {date:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int, str | None] | None:
    """Parse a CDXJ entry into ``(filename, offset, length, url)``. Return None for other lines."""
    _, separator, fields = line.partition(b" {")
    if not separator or line.startswith(b"!"):
        return None
    entry = json.loads(b"{" + fields)
    return (
        entry["filename"],
        int(entry["offset"]),
        int(entry["length"]),
        entry.get("url"),
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on a malformed record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:20]!r}")
        fields = _parse_fields(stream)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("WARC record without a length, or cut short")
        http_head = None
        if fields.get("content-type", "").startswith("application/http"):
            header, _, block = block.partition(b"\r\n\r\n")
            http_head = header.decode("latin-1")
        yield Record(
            fields.get("warc-type"),
            fields.get("warc-record-id"),
            fields.get("warc-refers-to"),
            int(fields["page-id"]) if "page-id" in fields else None,
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            fields.get("warc-payload-digest"),
            http_head,
            block,
        )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
