"""Locate the members of a ZIP or ZIP64 archive with range reads, without extracting them."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    fields: str
    signature: bytes

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# ZIP record layouts and their signatures. Unused fields are skipped as pad bytes.
_END_RECORD = _RecordLayout("<4s6xHIIH", b"PK\x05\x06")
_ZIP64_LOCATOR = _RecordLayout("<4s4xQ4x", b"PK\x06\x07")
_ZIP64_END_RECORD = _RecordLayout("<4s28xQQQ", b"PK\x06\x06")
_CENTRAL_HEADER = _RecordLayout("<4s4xHH8xIIHHH8xI", b"PK\x01\x02")
_LOCAL_HEADER = _RecordLayout("<4s22xHH", b"PK\x03\x04")

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """An archive member whose data starts at ``offset`` and is compressed with ``method``."""

    name: str
    method: int
    offset: int
    length: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raise if the archive is corrupt or encrypted."""
    n_members, size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_members):
        flags, method, compressed_size, file_size, *lengths, header_offset = _unpack(
            _CENTRAL_HEADER, directory, pos
        )
        name_offset = pos + _CENTRAL_HEADER.size
        extra_offset = name_offset + lengths[0]
        pos = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header repeats the name, but its extra fields may differ from the directory's.
        data_offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_read(_LOCAL_HEADER, file, header_offset))
        )
        yield Member(name, method, data_offset, compressed_size)


def _unpack(layout: _RecordLayout, data: bytes, offset: int = 0) -> tuple:
    if (
        not data.startswith(layout.signature, offset)
        or len(data) < offset + layout.size
    ):
        raise ValueError("damaged ZIP directory")
    return struct.unpack_from(layout.fields, data, offset)[1:]


def _read(layout: _RecordLayout, file: pa.NativeFile, offset: int) -> tuple:
    return _unpack(layout, file.read_at(layout.size, offset))


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(len(tail) - _END_RECORD.size + len(_END_RECORD.signature), 0)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    while (pos := tail.rfind(_END_RECORD.signature, 0, pos)) >= 0:
        n_members, size, offset, comment_length = _unpack(_END_RECORD, tail, pos)
        if pos + _END_RECORD.size + comment_length != len(tail):
            continue
        locator_offset = pos - _ZIP64_LOCATOR.size
        if locator_offset >= 0 and tail.startswith(
            _ZIP64_LOCATOR.signature, locator_offset
        ):
            return _read(
                _ZIP64_END_RECORD, file, *_unpack(_ZIP64_LOCATOR, tail, locator_offset)
            )
        return n_members, size, offset
    raise ValueError("not a ZIP file, or cut short")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values
