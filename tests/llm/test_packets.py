"""Tests for hash key grouping and lookup against a pure Python reference."""

import numpy as np
import pytest

from tallyfit.llm import packets
from tallyfit.llm.words import mix64


def _invert_hash(values):
    inverse = np.uint64(pow(int(packets._HASH_MULTIPLIER), -1, 2**64))
    return (np.array(values, np.int64).view(np.uint64) * inverse).view(np.int64)


KEY_CASES = {
    "none": np.zeros(0, np.int64),
    "all equal": np.full(100, -7),
    "repeated hashes": mix64(np.arange(50_000) % 9973),
    "twins": np.concatenate(
        [mix64(np.arange(500)) | 1, mix64(np.arange(900) % 700) & -2]
    ),
    "equal leading bits": _invert_hash([3, 1, 2, 1, 3, 0, 2, -1, -3, -1, -2]),
}


@pytest.mark.parametrize("keys", KEY_CASES.values(), ids=KEY_CASES)
def test_distinct_assigns_one_group_per_unique_key(keys):
    unique_indices, group_ids = packets.distinct(keys)
    assert sorted(keys[unique_indices].tolist()) == sorted(set(keys.tolist()))
    assert keys[unique_indices][group_ids].tolist() == keys.tolist()


@pytest.mark.parametrize("keys", KEY_CASES.values(), ids=KEY_CASES)
def test_key_index_finds_only_indexed_keys(keys):
    indexed_keys = np.unique(keys)
    index = packets.KeyIndex(indexed_keys)
    lookup_keys = np.concatenate(list(KEY_CASES.values()))
    positions = {key: i for i, key in enumerate(indexed_keys[index.order].tolist())}
    assert index.find(lookup_keys).tolist() == [
        positions.get(key, len(indexed_keys)) for key in lookup_keys.tolist()
    ]
