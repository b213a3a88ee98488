"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text on its own yields the same two tokens. The last token of a
prefix is therefore the unique token ending there that is compatible with the last token of the
preceding prefix, and the token count is that prefix's count plus one.
"""

import json
import math
import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable, Hashable
from itertools import accumulate, chain, pairwise
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyfit.llm.words import get_binary_buffers, to_list_array

# The characters with Unicode's White_Space property.
_SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
_WHITESPACE_RUN = re.compile(f"[{_SPACES}]{{2,}}")
# Punctuation that never merges with a preceding letter.
_PUNCTUATION = '!"#$%&)*,.:;?'
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The only pre-tokens that are split further when their last letter is removed.
_CONTRACTIONS = ("'re", "'ve", "'ll")

_CHUNKS_PER_BATCH = 1000
_DELTA_BYTES = 4
_MAX_CACHE_ENTRY_BYTES = 64 * _DELTA_BYTES
_NO_TOKEN = -1
# Token pairs are packed as left * _PAIR_BASE + right. A power of two would cause dict collisions.
_PAIR_BASE = 10_368_889


class _BoundedCache(dict):
    """Memoization cache for small values that is cleared once it reaches ``max_size`` entries."""

    def __init__(self, compute: Callable | None, max_size: int):
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Hashable):
        return self.keep(key, self._compute(key))

    def keep(self, key: Hashable, value):
        if len(self) >= self._limit:
            self.clear()
        if not isinstance(value, bytes) or len(value) <= _MAX_CACHE_ENTRY_BYTES:
            self[key] = value
        return value


class MergeRules:
    """The merge rules of a BPE model, applied to one pre-token at a time."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left] * _PAIR_BASE + vocab[right]] = rank

        # Map each token that encoding can produce to (merge rank, left token, right token).
        symbols = [
            text for text in vocab if len(text.removesuffix(self._word_end)) == 1
        ]
        self._origins = {vocab[text]: (-1, _NO_TOKEN, _NO_TOKEN) for text in symbols}
        for rank, (left, right) in enumerate(merges):
            parts = vocab[left], vocab[right]
            if all(part in self._origins for part in parts) and self._stay_apart(
                *parts, rank
            ):
                self._origins.setdefault(vocab[left + right], (rank, *parts))

        self._tokens = {
            text: token for text, token in vocab.items() if token in self._origins
        }
        stems = [text.removesuffix(self._word_end) for text in self._tokens]
        self._beginnings = {
            stem[:end] for stem in stems for end in range(len(stem) + 1)
        }
        self._moves = _BoundedCache(self._move, 2**17)
        self._compatible = _BoundedCache(self._is_compatible, 2**19)
        # DP table over the prefixes of the latest pre-token: search state, last token (times
        # _PAIR_BASE) and token count if the word continues, then token count if it ends there.
        self._piece = ""
        self._table = ([""], [_NO_TOKEN * _PAIR_BASE], [0], [0])

    def steps(self, pretoken: str) -> bytes:
        """Return per-symbol count deltas, reusing the prefix shared with the previous pre-token."""
        transitions = self._moves
        compatible = self._compatible
        common_prefix_len = 0
        for symbol, prev_symbol in zip(pretoken, self._piece):
            if symbol != prev_symbol:
                break
            common_prefix_len += 1
        for column in self._table:
            del column[common_prefix_len + 1 :]
        self._piece, (states, last_tokens, counts, final_counts) = pretoken, self._table

        state = states[-1]
        for symbol in pretoken[common_prefix_len:]:
            state, inner_tokens, final_tokens = transitions[state + symbol]
            # If no longer token is compatible, the last token must be the symbol itself.
            for token, offset in final_tokens:
                if offset == -1 or compatible[last_tokens[offset] + token]:
                    break
            final_counts.append(counts[offset] + 1)
            for token, offset in inner_tokens:
                if offset == -1 or compatible[last_tokens[offset] + token]:
                    break
            counts.append(counts[offset] + 1)
            last_tokens.append(token * _PAIR_BASE)
            states.append(state)
        return _delta_encode(final_counts)

    def _move(self, text: str) -> tuple[str, tuple, tuple]:
        """Return the next search state and the word-internal and word-final tokens ending here.

        The state is the longest suffix of ``text`` that is a prefix of some token.
        """
        if text not in self._beginnings:
            return self._moves[text[1:]]
        suffixes = [text[start:] for start in range(len(text))]
        inner_tokens, final_tokens = (
            tuple(
                (self._tokens[suffix + end_marker], -len(suffix))
                for suffix in suffixes
                if suffix + end_marker in self._tokens
            )
            for end_marker in ("", self._word_end)
        )
        if not inner_tokens or not final_tokens:
            raise ValueError("the vocabulary lacks a token for a single byte")
        return text, inner_tokens, final_tokens

    def _is_compatible(self, pair: int) -> bool:
        left, right = divmod(pair, _PAIR_BASE)
        return left == _NO_TOKEN or self._stay_apart(left, right, math.inf)

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo both tokens' merges in reverse and check that no cross-boundary merge wins first."""
        while self._ranks.get(left * _PAIR_BASE + right, math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class PrefixCounter:
    """Counts as the ``tokenizers`` library does for a byte-level BPE definition in JSON.

    That library normalises and cuts the text into pieces; it never encodes here.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        check_supported(config)
        self._pieces = _BoundedCache(MergeRules(config["model"]).steps, 2**19)
        self._chunks = _BoundedCache(None, 2**20)

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        delimiters = set(_PUNCTUATION).difference(*special_tokens)
        self._is_mark = np.array([chr(byte) in delimiters for byte in range(256)])
        # A chunk is irregular if a prefix is split or lowercased differently from the full chunk.
        patterns = [
            f"^[^{_SPACES}]",
            f"^.[{_SPACES}]",
            "(?i:'[rvl])",
            "İ",
            self._specials.pattern,
        ]
        self._is_irregular = re.compile("|".join([*patterns, "^.$"]), re.DOTALL).search
        normalizers = [
            step
            for step in _flatten_component(config["normalizer"])
            if step["type"] != "Replace"
        ]
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "normalizer": {"type": "Sequence", "normalizers": normalizers},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalize = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str

    def prefix_counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text, starting with the empty prefix.

        Counts are not monotonic: a longer prefix can have fewer tokens.
        """
        chunks, text_offsets = _split_into_chunks(texts, self._is_mark)
        encoded = pc.dictionary_encode(chunks)
        deltas = pa.array(self._steps_of_chunks(encoded.dictionary), pa.binary()).take(
            encoded.indices
        )
        byte_offsets, data = get_binary_buffers(deltas)
        starts = byte_offsets[text_offsets] // _DELTA_BYTES
        counts = np.insert(data.view(np.int32), starts[:-1], 0).cumsum(dtype=np.int32)
        list_offsets = starts + np.arange(len(starts))
        counts -= np.repeat(counts[list_offsets[:-1]], np.diff(list_offsets))
        return to_list_array(counts, list_offsets)

    def _steps_of_chunks(self, chunks: pa.Array) -> list[bytes]:
        """Return each chunk's token count deltas, packed as one int32 per code point."""
        keys = chunks.to_numpy(zero_copy_only=False).tolist()
        deltas = list(map(self._chunks.get, keys))
        regular_indices = {}
        for i in [i for i, cached in enumerate(deltas) if cached is None]:
            chunk = keys[i].decode(errors="replace")
            if self._is_irregular(chunk) or not unicodedata.is_normalized("NFC", chunk):
                deltas[i] = self._chunks.keep(keys[i], self._irregular_steps(chunk))
            else:
                regular_indices[chunk] = i
        # Sort so that consecutive pre-tokens share prefixes and can reuse the DP table.
        pending = sorted(regular_indices, key=lambda chunk: chunk[1:].lower())
        for start in range(0, len(pending), _CHUNKS_PER_BATCH):
            batch = pending[start : start + _CHUNKS_PER_BATCH]
            for i, chunk_deltas in zip(
                map(regular_indices.get, batch), self._regular_steps(batch)
            ):
                deltas[i] = self._chunks.keep(keys[i], chunk_deltas)
        return deltas

    def _regular_steps(self, chunks: list[str]) -> list[bytes]:
        """Compute deltas for a batch of chunks by summing the byte deltas of each code point."""
        offsets = [0, *accumulate(map(len, chunks))]
        text = self._normalize("".join(chunks))
        if len(text) != offsets[-1]:
            return list(map(self._irregular_steps, chunks))
        pretokens, spans = zip(*self._cut(text))
        starts, ends = np.fromiter(chain.from_iterable(spans), np.intp).reshape(-1, 2).T
        n_skipped = np.repeat(ends - np.cumsum(ends - starts), ends - starts)
        char_indices = n_skipped + np.arange(len(n_skipped))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)[char_indices]
        utf8_widths = 1 + np.digitize(code_points, (0x80, 0x800, 0x10000))
        byte_deltas = np.frombuffer(
            b"".join(map(self._pieces.__getitem__, pretokens)), np.int32
        )
        deltas = np.zeros(len(text), np.int32)
        deltas[char_indices] = np.add.reduceat(
            byte_deltas, np.cumsum(utf8_widths) - utf8_widths
        )
        data = deltas.tobytes()
        return [
            data[_DELTA_BYTES * start : _DELTA_BYTES * end]
            for start, end in pairwise(offsets)
        ]

    def _irregular_steps(self, chunk: str) -> bytes:
        deltas, start = [], 0
        for special_match in self._specials.finditer(chunk):
            # A special token is encoded as ordinary text until its last character completes it.
            counts = self._ordinary_counts(chunk[start : special_match.end() - 1])
            deltas.append(
                _delta_encode([*counts, counts[special_match.start() - start] + 1])
            )
            start = special_match.end()
        return b"".join([*deltas, _delta_encode(self._ordinary_counts(chunk[start:]))])

    def _ordinary_counts(self, text: str) -> list[int]:
        """Return the token count of every prefix, starting with the empty prefix."""
        normalized = self._normalize(text)
        counts, starts = self._normal_counts(normalized)
        prefix_counts, offset, pending = [0], 0, ""
        for character in text:
            pending += character
            suffix = self._normalize(pending)
            if normalized.startswith(suffix, offset):
                offset, pending = offset + len(suffix), ""
                prefix_counts.append(counts[offset])
            else:
                # The prefix ends before a combining mark, so its last pre-tokens differ.
                pretoken_index = bisect_left(starts, offset) - 2
                start = starts[pretoken_index] if pretoken_index > 2 else 0
                prefix_counts.append(
                    counts[start] + self._total(normalized[start:offset] + suffix)
                )
        return prefix_counts

    def _normal_counts(self, text: str) -> tuple[list[int], list[int]]:
        """Return the prefix token counts and pre-token start offsets of a normalized text."""
        counts, starts = [0], []
        for pretoken, (start, end) in self._cut(text):
            base_count, local_counts = counts[-1], list(
                accumulate(array("i", self._pieces[pretoken]))
            )
            if len(pretoken) > end - start:
                byte_ends = accumulate(map(len, map(str.encode, text[start:end])))
                local_counts = [local_counts[n_bytes - 1] for n_bytes in byte_ends]
            counts += [base_count] * (start + 1 - len(counts))
            counts += [base_count + count for count in local_counts]
            if pretoken in _CONTRACTIONS:
                counts[end - 1] = base_count + self._total(pretoken[:-1])
            starts.append(start)
        counts += [counts[-1]] * (len(text) + 1 - len(counts))
        if whitespace := _WHITESPACE_RUN.match(text):
            # The last space attaches to the next word, but stays in the run if the text ends there.
            counts[whitespace.end()] = self._total(whitespace[0])
        return counts, starts

    def _total(self, text: str) -> int:
        return sum(
            sum(array("i", self._pieces[pretoken])) for pretoken, _ in self._cut(text)
        )


def _split_into_chunks(
    texts: pa.Array, is_delimiter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks (words with leading whitespace) and the index of each text's first chunk.

    No token spans a word and the whitespace or punctuation delimiter after it, so chunks can be
    counted independently. ``is_delimiter`` is a lookup table that flags the delimiter bytes.
    """
    offsets, data = get_binary_buffers(texts.fill_null(""))
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    lead_byte_indices = np.flatnonzero(data >= 0xC0)
    for space in (
        character.encode() for character in _SPACES if not character.isascii()
    ):
        starts = lead_byte_indices
        for i, byte in enumerate(space):
            starts = starts[data.take(starts + i, mode="clip") == byte]
        is_whitespace[starts[:, None] + np.arange(len(space))] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] > is_whitespace[:-1]
    before_delimiter = np.flatnonzero(is_delimiter[data[1:]])
    is_boundary[before_delimiter[_IS_LETTER[data[before_delimiter]]] + 1] = True
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, offsets)


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer config could produce incorrect counts."""
    model = config["model"]
    pre_tokenizers = _flatten_component(config["pre_tokenizer"])
    drops_space = any(
        step["type"] == "Split" and step["behavior"] == "Removed"
        for step in pre_tokenizers
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[collapse_whitespace] * drops_space,
    ]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or [step["type"] for step in pre_tokenizers]
        != ["Split"] * drops_space + ["ByteLevel"]
        or pre_tokenizers[-1]["add_prefix_space"]
        or pre_tokenizers[-1].get("use_regex", True) == drops_space
        or any(
            step not in supported_normalizers
            for step in _flatten_component(config["normalizer"])
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers that cut at words are supported"
        )


def _delta_encode(counts: list[int]) -> bytes:
    return array("i", map(sub, counts[1:], counts)).tobytes()


def _flatten_component(component: dict | None) -> list[dict]:
    if component and component["type"] == "Sequence":
        return component.get("normalizers") or component.get("pretokenizers") or []
    return [component] if component else []
