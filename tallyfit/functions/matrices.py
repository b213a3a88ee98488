"""Conversions between Arrow vector batches and NumPy matrices for executor-side linear algebra."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column's non-null lists to matrix rows. Each list must have length ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class RowBatch(NamedTuple):
    """A batch of vectors, stored as a dense matrix in ``values`` or as compressed sparse rows.

    Both matrix products support multiple models at once, with one model per row of the argument.
    """

    width: int
    values: np.ndarray
    indices: np.ndarray | None = None
    lengths: np.ndarray | None = None

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row of ``weights`` with each vector."""
        if self.indices is None:
            return weights @ self.values.T
        nonempty_rows = np.flatnonzero(self.lengths)
        offsets = (np.cumsum(self.lengths) - self.lengths)[nonempty_rows]
        indices = self.indices.astype(np.intp)
        products = np.zeros((len(weights), len(self.lengths)))
        for product, model_weights in zip(products, weights):
            product[nonempty_rows] = np.add.reduceat(
                model_weights[indices] * self.values, offsets
            )
        return products

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute a weighted sum of the vectors for each row of ``weights``."""
        if self.indices is None:
            return weights @ self.values
        indices = self.indices.astype(np.intp)
        scaled = (np.repeat(row, self.lengths) * self.values for row in weights)
        return np.stack(
            [np.bincount(indices, terms, self.width) for terms in scaled], dtype=float
        )


def to_row_batch(values: pa.ListArray, indices: pa.ListArray, width: int) -> RowBatch:
    """Build a ``RowBatch`` from the values and indices of a ``VectorColumn``.

    Rows with values but no indices are dense. Rows with no values are zero vectors.
    """
    flat_values = values.flatten().to_numpy()
    sparse_indices = indices.flatten().to_numpy()
    if not len(sparse_indices) and len(flat_values) == len(values) * width:
        return RowBatch(width, flat_values.reshape(-1, width))
    lengths = values.value_lengths().to_numpy()
    is_dense = np.repeat(indices.value_lengths().to_numpy() == 0, lengths)
    column_indices = np.empty(len(flat_values), np.int32)
    column_indices[is_dense] = np.arange(is_dense.sum()) % width
    column_indices[~is_dense] = sparse_indices
    return RowBatch(width, flat_values, column_indices, lengths)
