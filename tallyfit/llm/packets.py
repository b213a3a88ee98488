"""Pack many small entries into one row per destination shard for efficient shuffles.

Each row holds the raw bytes of parallel NumPy arrays. Spark copies binary values in bulk, whereas
it processes array columns element by element. Entries are indexed along the last axis.
"""

import numpy as np
import pyarrow as pa

from tallyfit.llm.words import get_binary_buffers

# Multiplying by this odd constant is a bijection that mixes every key bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id for each hashed key."""
    shards = (keys.view(np.uint64) >> np.uint64(33)).view(np.int64)
    shards *= n_shards
    shards >>= 31
    return shards


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort entries by shard, as used by ``pack_by_shard``."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray | np.generic) -> pa.Table:
    """Pack entries into one row per ``shard``. Scalars are repeated in every row."""
    order = argsort_by_shard(shards)
    shard_starts = np.flatnonzero(np.diff(shards.take(order), prepend=-1))
    packed_columns = {"shard": shards[order[shard_starts]].astype(np.int32)}
    for name, column in columns.items():
        is_scalar = not np.ndim(column)
        packed_columns[name] = (
            np.full(len(shard_starts), column)
            if is_scalar
            else packed(column.take(order, -1), shard_starts)
        )
    return pa.table(packed_columns)


def packed(values: np.ndarray, firsts: np.ndarray | int = 0) -> pa.Array:
    """Pack values into a binary column with rows starting at ``firsts`` (one row by default)."""
    data = np.ascontiguousarray(values.T)
    entry_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    offsets = pa.array(np.append(firsts, len(data)) * entry_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_column(
    table: pa.Table | pa.RecordBatch,
    name: str,
    width: int | None = None,
    dtype: type = np.int64,
) -> np.ndarray:
    """Unpack a binary column into one array, or a matrix if each entry has ``width`` values."""
    values = get_binary_buffers(table[name])[1].view(dtype)
    return values.reshape(-1, width).T if width else values


def union_tables(*tables: pa.Table) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default")


def _rehash_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * _HASH_MULTIPLIER


def _sort_rehashed_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rehashed keys in ascending order, along with their original indices.

    ``sort`` is several times faster than ``argsort``, so the indices are packed into the low bits.
    A second sort fixes the order of the few keys that differ only in those bits.
    """
    hashes = _rehash_keys(keys)
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    tagged = hashes & ~index_mask
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(fixup_order), order.take(fixup_order)
    return sorted_hashes, order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one entry per distinct key, and each entry's group id (inverse index)."""
    sorted_hashes, order = _sort_rehashed_keys(keys)
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    sorted_group_ids = np.cumsum(is_first, out=sorted_hashes.view(np.int64))
    group_ids = np.empty_like(order)
    sorted_group_ids -= 1
    group_ids[order] = sorted_group_ids
    return order.take(np.flatnonzero(is_first)), group_ids


class KeyIndex:
    """Lookup index over distinct hashed ``keys``, stored in the order ``keys[order]``.

    A directory indexed by the high bits points at or just before each key, so a lookup needs only
    a few linear probes. Each probe is vectorized across all lookups.
    """

    def __init__(self, keys: np.ndarray):
        sorted_hashes, self.order = _sort_rehashed_keys(keys)
        n_bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - n_bits)
        slot_sizes = np.bincount(self._slots(sorted_hashes), minlength=2**n_bits)
        self._directory = np.zeros(len(slot_sizes), np.int32)
        np.cumsum(slot_sizes[:-1], out=self._directory[1:])
        self._keys = np.append(sorted_hashes, ~np.uint64(0))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or ``len(order)`` if it is not found."""
        targets = _rehash_keys(keys)
        positions = self._directory.take(self._slots(targets)).astype(np.intp)
        probed_keys = self._keys.take(positions)
        pending = np.flatnonzero(probed_keys < targets)
        while len(pending):
            positions[pending] = next_positions = positions.take(pending) + 1
            probed_keys[pending] = next_keys = self._keys.take(next_positions)
            pending = pending.take(np.flatnonzero(next_keys < targets.take(pending)))
        positions[np.flatnonzero(probed_keys != targets)] = len(self.order)
        return positions


def sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int = 0) -> np.ndarray:
    """Sum values by group. Group ids are zero-based."""
    if values.ndim == 1:
        return np.bincount(group_ids, values, n_groups).astype(values.dtype)
    return np.stack([sum_by(group_ids, row, n_groups) for row in values])
