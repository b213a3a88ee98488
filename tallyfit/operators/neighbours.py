"""Nearest neighbours by cosine similarity.

Each task computes similarities as matrix products and emits only the top candidates per vector,
so the full cross join is never materialized as rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
)

from tallyfit.functions.matrices import to_dense_matrix
from tallyfit.functions.vectors import all_finite
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.operators.shards import per_shard

_MIN_BLOCK, _MAX_BLOCK = 2048, 65_536
# A task holds two blocks in memory, so high-dimensional input gets fewer vectors per block.
_MAX_BLOCK_VALUES = 2**22
_PRODUCTS_AT_ONCE = 2**22
_VECTOR_BATCH_SIZE = 1024


def nearest_by_cosine(rows: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours for each unique string ``key``.

    Returns the key, ``rank``, ``neighbour`` and ``similarity``, exact for any number of vectors.
    Vectors are partitioned into blocks of bounded size and compared one block pair at a time, so
    compute grows quadratically while per-task memory stays bounded. Zero vectors and vectors with
    non-finite values are excluded.
    """
    is_nonzero = (array_max("vector") > 0) | (array_min("vector") < 0)
    vectors_df = rows.select(col(key).alias("key"), col(vector).alias("vector")).filter(
        all_finite(col("vector")) & is_nonzero
    )
    n_vectors, n_values = (
        vectors_df.agg(count("*"), F.sum(size("vector"))).fillna(0).first()
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    block_size = np.clip(n_vectors / math.sqrt(2 * cores), _MIN_BLOCK, _MAX_BLOCK)
    n_blocks = math.ceil(max(n_vectors / block_size, n_values / _MAX_BLOCK_VALUES, 1))

    block = pmod(F.hash("key"), lit(n_blocks))
    other_block = col("other")
    replicated_df = vectors_df.withColumn(
        "other", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    query_df, reference_df = (
        replicated_df.select(shard.alias("shard"), "key", "vector")
        for shard in (block * n_blocks + other_block, other_block * n_blocks + block)
    )
    schema = "key string, neighbour string, similarity double"
    candidates_df = per_shard(
        partial(_search_tile, k=k), query_df, reference_df, n_blocks**2, schema
    )
    top_df = top_k_per_group(
        candidates_df, ["key"], [desc("similarity"), "neighbour"], k
    )
    return top_df.select(col("key").alias(key), "rank", "neighbour", "similarity")


def _search_tile(visitors: pa.Table, members: pa.Table, k: int) -> pa.Table:
    indices = similarities = np.empty((0, 0), int)
    if len(visitors) and len(members):
        key_order = pc.sort_indices(members["key"]).to_numpy()
        unit_vectors = _normalize_rows(_to_matrix(members["vector"])[key_order])
        indices, similarities = _top_k_neighbours(
            _to_matrix(visitors["vector"]), unit_vectors, k + 1
        )
        indices = key_order[indices]
    matches = pa.table(
        {
            "key": visitors["key"].take(
                np.repeat(np.arange(len(indices)), indices.shape[1])
            ),
            "neighbour": members["key"].take(indices.ravel()),
            "similarity": similarities.ravel().astype(float).clip(-1, 1),
        }
    )
    return matches.filter(pc.not_equal(matches["key"], matches["neighbour"]))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector. Zero-copy if the input has a single chunk."""
    return to_dense_matrix(
        vectors.chunk(0) if vectors.num_chunks == 1 else vectors, len(vectors[0])
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Floating-point input is modified in place."""
    matrix = matrix if matrix.dtype.kind == "f" else matrix.astype(float)
    for start in range(0, len(matrix), _VECTOR_BATCH_SIZE):
        batch = matrix[start : start + _VECTOR_BATCH_SIZE]
        batch /= np.linalg.norm(batch, axis=1, keepdims=True)
    return matrix


def _top_k_neighbours(
    queries: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of the ``k`` nearest ``unit_vectors`` for each query."""
    k = min(k, len(unit_vectors))
    batch_size = max(1, _PRODUCTS_AT_ONCE // len(unit_vectors))
    indices, scores = [], []
    for start in range(0, len(queries), batch_size):
        products = (
            _normalize_rows(queries[start : start + batch_size].copy()) @ unit_vectors.T
        )
        indices.append(np.argpartition(products, -k, axis=1)[:, -k:].copy())
        scores.append(np.take_along_axis(products, indices[-1], axis=1))
    indices = np.vstack(indices)
    scores = np.vstack(scores)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
