"""Tokenize batches of text into hashed words and terms with vectorized NumPy operations."""

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**20

# Per-row overhead added to the text size, so that batches of very short texts are bounded too.
_ROW_BYTES = 512
# Longer spans are hashed individually instead of in vectorized 8-byte chunks.
_LONG_SPAN = 64
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64).view(np.int64)
_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Character classes used to find term boundaries.
GAP, SMALL, CAPITAL, DIGIT, IDEOGRAPH = range(5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = np.asarray(values, np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine existing hashes element-wise. The result depends on argument order."""
    for other in others:
        first = first * _MULTIPLIER + other
    return first


def hash_integers(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Hash arbitrary integers together element-wise. The result depends on argument order."""
    return mix64(combine_hashes(first, *others))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window ``hashes[i : i + window_size]``."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return hash_integers(
        *(hashes[shift : shift + n_windows] for shift in range(window_size))
    )


def get_batch_slices(texts: pa.Array, run_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``run_bytes`` each, without splitting any text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // run_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    run_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones to limit the size of intermediate arrays."""
    for batch in filter(len, batches):
        yield from (
            batch[row_slice] for row_slice in get_batch_slices(batch[column], run_bytes)
        )


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from ``offsets``, or with one list per matrix row if omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of a string or binary column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split on ASCII whitespace and hash each ASCII-lowercased word. Null texts yield no words.

    ``starts`` and ``ends`` are offsets into ``data``, which holds the original UTF-8 bytes.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    (offsets, data), (_, lowercased) = get_binary_buffers(padded), get_binary_buffers(
        pc.ascii_lower(padded)
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes = _hash_spans(lowercased, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), data, starts, ends)


class Terms(NamedTuple):
    """Flattened terms of a batch of texts, with code point offsets relative to each text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_number: np.ndarray
    is_capitalised: np.ndarray
    stems: list[np.ndarray]


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else SMALL
    return DIGIT if category[0] == "N" else GAP


_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code_point)) for code_point in range(2**16)], np.uint8
)
_LOWER_CASE = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(2**16)], np.uint16
)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and replacing invalid UTF-8."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def split_terms(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> Terms:
    """Tokenize into letter sequences, numbers such as ``1,250.5`` and single ideographs.

    Hashes are case-insensitive. Punctuation, symbols and characters outside the Basic Multilingual
    Plane are treated as separators. ``stems`` holds the hashes of the term prefixes for each
    length in ``stem_lengths``.
    """
    strings = decode_texts(texts)
    offsets = np.cumsum([1, *(len(string) + 1 for string in strings)])
    code_points = np.frombuffer(
        " ".join(["", *strings, " "]).encode("utf-32-le"), np.int32
    )
    code_points = code_points.astype(np.intp)
    classes = _CHARACTER_CLASSES.take(code_points, mode="clip")

    after_digit = np.flatnonzero(classes == DIGIT) + 1
    is_separator = np.isin(code_points[after_digit], [ord("."), ord(",")])
    classes[after_digit[is_separator & (classes[after_digit + 1] == DIGIT)]] = DIGIT

    token_types = classes - (classes == CAPITAL)
    boundaries = (
        np.flatnonzero(
            (token_types[1:] != token_types[:-1]) | (token_types[1:] == IDEOGRAPH)
        )
        + 1
    )
    start_indices = np.flatnonzero(token_types[boundaries] != GAP)
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    lowercased = _LOWER_CASE.take(code_points, mode="clip").view(np.uint8)
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    stem_ends = (np.minimum(ends, starts + length) for length in stem_lengths)
    return Terms(
        _hash_spans(lowercased, 2 * starts, 2 * ends),
        bounds,
        starts - text_starts,
        ends - text_starts,
        is_number=classes[starts] == DIGIT,
        is_capitalised=(classes[starts] == CAPITAL) & (classes[starts + 1] == SMALL),
        stems=[
            _hash_spans(lowercased, 2 * starts, 2 * stem_end) for stem_end in stem_ends
        ],
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=1)
    lengths = ends - starts
    hashes = hash_integers(
        lengths, int64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunks = int64_view[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = hash_integers(hashes[pending], chunks)
        pending = pending[remaining > 8]
        if not len(pending):
            break
    for index in pending:
        digest = hashlib.blake2b(
            data[starts[index] : ends[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest, signed=True)
    return hashes
