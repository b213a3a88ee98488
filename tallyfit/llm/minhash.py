"""Shingling, one-permutation MinHash signatures, and exact Jaccard checks for small groups."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfit.llm.words import (
    hash_integers,
    mix64,
    list_parent_indices,
    split_words,
    hash_windows,
)

_MATMUL_CHUNK_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles. Shorter texts yield one; blank texts yield none."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that windows do not cross into the next one.
    padded_offsets = words.bounds + np.arange(len(words.bounds)) * width
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[np.arange(len(words.hashes)) + list_parent_indices(words.bounds) * width] = (
        words.hashes
    )

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    bounds = np.append(0, np.cumsum(counts))
    starts = np.arange(bounds[-1]) + np.repeat((padded_offsets - bounds)[:-1], counts)
    hashes = hash_windows(padded, width)[starts]
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return ShingleSets(hashes[unique_idx], np.searchsorted(unique_idx, bounds))


def compute_set_digests(sets: ShingleSets) -> pa.Array:
    """Return a 128-bit digest for each set. Equal sets have equal digests."""
    halves = [
        np.diff(np.append(0, np.cumsum(hashes))[sets.bounds])
        for hashes in (sets.hashes, mix64(sets.hashes))
    ]
    return pa.array(
        [digest.tobytes() for digest in np.stack(halves, axis=1)], pa.binary()
    )


def build_probe_orders(n_bins: int, seed: int) -> np.ndarray:
    """Return each bin's random probe sequence for densification, indexed ``[attempt, bin]``."""
    bin_hashes = mix64(np.arange(n_bins))
    return np.argsort(hash_integers(bin_hashes[:, None], bin_hashes, seed), axis=0)


def compute_signatures(sets: ShingleSets, probes: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature row per set.

    Uses one-permutation hashing with optimal densification (Shrivastava, 2017). The hash range is
    split into equal bins, each of which keeps its minimum hash. An empty bin copies the first
    non-empty bin in its probe sequence, so two sets collide in any bin with probability equal to
    their Jaccard similarity. An empty set has an all-zero signature.
    """
    n_sets, n_bins = len(sets.bounds) - 1, len(probes)
    cells = list_parent_indices(sets.bounds) * n_bins + (
        ((sets.hashes >> 32) + 2**31) * n_bins >> 32
    )
    min_idx = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.zeros(n_sets * n_bins, np.int64)
    is_filled = np.zeros(n_sets * n_bins, bool)
    values[cells[min_idx]], is_filled[cells[min_idx]] = sets.hashes[min_idx], True

    empty_cells = np.flatnonzero(
        ~is_filled & np.repeat(np.diff(sets.bounds) > 0, n_bins)
    )
    bins = empty_cells % n_bins
    for probe_bins in probes:
        if not len(empty_cells):
            break
        probed_cells = empty_cells - bins + probe_bins[bins]
        values[empty_cells] = values[probed_cells]
        miss_idx = np.flatnonzero(~is_filled[probed_cells])
        empty_cells = empty_cells[miss_idx]
        bins = bins[miss_idx]
    return values.reshape(n_sets, n_bins)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return each signature's LSH bucket key for every band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return hash_integers(*np.moveaxis(bands, 2, 0), np.arange(n_bands))


def find_similar_pairs(
    sets: ShingleSets, is_query: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, match) set indices with Jaccard similarity of at least ``threshold_pct``%."""
    sizes = np.diff(sets.bounds)
    set_ids = list_parent_indices(sets.bounds)
    _, shingle_ids, shingle_counts = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_relevant = np.zeros(len(shingle_counts), bool)
    is_relevant[shingle_ids[is_query[set_ids]]] = True
    is_relevant &= shingle_counts > 1
    # Before comparing, prune sets that share too few shingles to reach the threshold.
    is_shared = is_relevant[shingle_ids]
    is_candidate = (
        100 * np.bincount(set_ids[is_shared], minlength=len(sizes))
        >= threshold_pct * sizes
    )
    candidates = np.flatnonzero(is_candidate & (sizes > 0))
    query_rows = np.flatnonzero(is_query[candidates])

    entries = np.flatnonzero(is_shared & is_candidate[set_ids])
    entry_rows = np.searchsorted(candidates, set_ids[entries])
    chunks, columns = np.divmod(
        (np.cumsum(is_relevant) - 1)[shingle_ids[entries]], _MATMUL_CHUNK_COLUMNS
    )
    intersection = np.zeros((len(query_rows), len(candidates)), np.int64)
    for chunk in np.unique(chunks) if len(query_rows) else ():
        in_chunk = chunks == chunk
        incidence = np.zeros((len(candidates), columns[in_chunk].max() + 1), np.float32)
        incidence[entry_rows[in_chunk], columns[in_chunk]] = 1
        intersection += (incidence[query_rows] @ incidence.T).astype(np.int64)
    union = sizes[candidates[query_rows], None] + sizes[candidates] - intersection
    query_idx, match_idx = np.nonzero(100 * intersection >= threshold_pct * union)
    return candidates[query_rows[query_idx]], candidates[match_idx]
