"""Gram matrices (sums of column products), the sufficient statistics for least squares.

Each matrix is packed into ``sums``, its upper triangle in row-major order. Gram matrices of
disjoint sets of rows can be merged by addition.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tallyfit.functions.matrices import to_dense_matrix, matrix_to_list_array
from tallyfit.functions.sql_text import quoted
from tallyfit.functions.vectors import VectorColumn, array_literal
from tallyfit.operators.usable import all_finite, row_count_aggregates
from tallyfit.sources.tables import create_small_dataframe


def compute_column_gram(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_used``, ``n_rejected`` and ``sums`` per group in one aggregation.

    Supports streaming input. Rows with a null or non-finite value are excluded from all sums.
    There is one aggregate per column pair, which suits about a dozen columns; use
    :func:`compute_vector_gram` for wider input.
    """
    values = [
        f"if(_usable, double({quoted(name)}), 0) AS _{i}"
        for i, name in enumerate(columns)
    ]
    pairs = combinations_with_replacement(range(len(columns)), 2)
    sums = ", ".join(f"coalesce(sum(_{i} * _{j}), 0D)" for i, j in pairs)
    return (
        df.withColumn("_usable", all_finite(columns))
        .selectExpr(*map(quoted, group_cols), "_usable", *values)
        .groupBy(*group_cols)
        .agg(
            *row_count_aggregates(col("_usable")), expr(f"array({sums})").alias("sums")
        )
    )


def compute_vector_gram(df: DataFrame, column: str, width: int) -> DataFrame:
    """Compute the Gram matrix of the valid vectors in a wide column.

    Returns ``i``, ``j``, ``sum_product`` and ``n_used``. Each task multiplies its batches as
    matrices and emits a single upper triangle.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, n_used = np.zeros((width, width)), 0
        for batch in batches:
            matrix = to_dense_matrix(batch[0], width)
            total += matrix.T @ matrix
            n_used += len(matrix)
        triangle = matrix_to_list_array(total[np.triu_indices(width)][None])
        yield pa.record_batch({"n_used": [n_used], "sums": triangle})

    schema = "n_used bigint, sums array<double>"
    vector = VectorColumn(df, column)
    partial_df = (
        df.filter(vector.is_valid(width))
        .select(vector.dense())
        .mapInArrow(compute_partial_gram, schema)
    )
    # An input with no partitions runs no tasks, so add a row of zeros to still return zero sums.
    zeros_df = create_small_dataframe(
        df.sparkSession, [(0, np.zeros(math.comb(width + 1, 2)))], schema
    )
    return (
        explode_gram(partial_df.unionByName(zeros_df), width)
        .groupBy("i", "j")
        .agg(F.sum("sum_product").alias("sum_product"), F.sum("n_used").alias("n_used"))
    )


def explode_gram(gram_df: DataFrame, width: int) -> DataFrame:
    """Explode ``sums`` into one row per one-based index pair ``i <= j``, keeping ``n_used``."""
    i, j = (
        array_literal((index + 1).tolist(), "int") for index in np.triu_indices(width)
    )
    return gram_df.select(
        "n_used", posexplode("sums").alias("at", "sum_product")
    ).select(i[col("at")].alias("i"), j[col("at")].alias("j"), "sum_product", "n_used")


def to_matrix(sums: Sequence | np.ndarray) -> np.ndarray:
    """Unpack an upper triangle into a symmetric matrix. Also accepts a batch of triangles."""
    sums = np.asarray(sums, dtype=float)
    width = math.isqrt(2 * sums.shape[-1])
    i, j = np.triu_indices(width)
    matrix = np.empty((*sums.shape[:-1], width, width))
    matrix[..., i, j] = matrix[..., j, i] = sums
    return matrix
