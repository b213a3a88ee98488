"""Training examples, as a DataFrame and as cached blocks for iterative algorithms."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc

from tallyfit.functions.matrices import RowBatch, to_row_batch
from tallyfit.functions.vectors import VectorColumn
from tallyfit.operators.usable import RowCounts

T = TypeVar("T")

_TREE_FAN_IN = 64
# Size limits for the partial sums collected to the driver and for those merged by one task.
_MAX_FETCH_BYTES = 2**20
_MAX_MERGE_BYTES = 64 * 2**20

# Below this many multiplications, task launch overhead exceeds the compute time.
_MIN_PRODUCTS_PER_TASK = 1_000_000

# The bounding box is only computed for vectors up to this width. It excludes up to
# _MAX_OUTLIER_ROWS rows at each end of each feature's range.
MAX_BOUNDING_BOX_DIMS = 8
_MAX_OUTLIER_ROWS = 64


class Examples(NamedTuple):
    """Feature vectors of length ``width``, with one label expression per model to be trained.

    A row with a valid vector is used to train each model for which its label is not null.
    """

    rows: DataFrame
    features: str
    labels: Sequence[Column]
    width: int

    def vector(self) -> VectorColumn:
        """The features column, after checking that it holds numeric vectors."""
        return VectorColumn(self.rows, self.features)

    def usable(self) -> Column:
        """Return a non-null predicate for rows with a valid vector and at least one label."""
        return self.vector().is_valid(self.width) & coalesce(*self.labels).isNotNull()

    def origin(self) -> np.ndarray:
        """Return all-zero initial coefficients, one row per model with the bias last."""
        return np.zeros((len(self.labels), self.width + 1))


class HasVectorWidth(HasFeaturesCol):
    """Mixin for the ``numFeatures`` param, the expected length of a feature vector."""

    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "length of a valid vector; 0 takes the most frequent length, at the cost of a pass",
        TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(numFeatures=0)

    def vector_width(self, dataset: DataFrame) -> int:
        """Return ``numFeatures``, or the most frequent non-empty vector length if it is 0."""
        if n_features := self.getOrDefault(self.numFeatures):
            return n_features
        size = VectorColumn(dataset, self.getFeaturesCol()).size
        size_counts = dataset.filter(size > 0).groupBy(size.alias("size")).count()
        most_frequent = size_counts.orderBy(desc("count"), "size").first()
        if most_frequent is None:
            raise ValueError("there are no usable rows to fit")
        return most_frequent["size"]


class Profile(NamedTuple):
    """Summary statistics of the training examples.

    The sums have one row per model and treat each vector as ending in a constant 1 for the
    intercept. ``lowest`` and ``highest`` define a bounding box that contains all vectors except
    a bounded number of outliers.
    """

    tally: RowCounts
    sum_x: np.ndarray
    sum_xx: np.ndarray
    sum_xy: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def n_rows(self) -> np.ndarray:
        """Number of training rows per model."""
        return self.sum_x[:, -1]


def weighted_sums_with_intercept(
    batch: RowBatch, row_weights: np.ndarray
) -> np.ndarray:
    """Compute weighted sums of the vectors, appending the total weight as the intercept term."""
    return np.column_stack([batch.weighted_sums(row_weights), row_weights.sum(axis=1)])


class _Block(NamedTuple):
    """A batch's valid vectors, their labels (one row per model) and its rejected row count."""

    vectors: RowBatch
    labels: np.ndarray
    n_rejected: int


class ExampleBlocks:
    """Examples packed into NumPy blocks and cached on the executors between passes.

    This is the only RDD in the library. A pass over it avoids query planning and row conversion,
    and partial sums are merged by tree aggregation instead of in a single task. Lost blocks are
    recomputed from their lineage.
    """

    def __init__(self, blocks: RDD, width: int, n_models: int):
        self._model_bytes = 8 * n_models * (width + 1)
        stats = _tree_sum(
            blocks.map(_profile_block), _merge_profiles, 3 * self._model_bytes
        )
        empty_stats = (
            np.zeros(3, int),
            np.zeros((3, n_models, width + 1)),
            np.zeros((0, 2 * width)),
        )
        counts, sums, extremes = stats or empty_stats
        *row_counts, n_values = counts.tolist()
        n_outliers = min(_MAX_OUTLIER_ROWS, row_counts[0] // (4 * width))
        bounds = extremes[n_outliers] if len(extremes) else np.zeros(2 * width)
        self.width, self.n_passes = width, 1
        self.profile = Profile(
            RowCounts(*row_counts), *sums, bounds[:width], -bounds[width:]
        )
        n_tasks = 1 + n_values * n_models // _MIN_PRODUCTS_PER_TASK
        if n_tasks < blocks.getNumPartitions():
            blocks = blocks.coalesce(n_tasks)
        self._filled = blocks.filter(lambda block: block.labels.size)

    def sum(
        self,
        map_func: Callable[[RowBatch, np.ndarray], T],
        reduce_func: Callable[[T, T], T] = np.add,
        n_bytes: int | None = None,
    ) -> T:
        """Sum ``map_func(vectors, labels)`` over all blocks. Missing labels are NaN.

        ``n_bytes`` estimates the size of one result and defaults to that of all model coefficients.
        """
        self.n_passes += 1
        block_sums = self._filled.map(
            lambda block: map_func(block.vectors, block.labels)
        )
        total = _tree_sum(block_sums, reduce_func, n_bytes or self._model_bytes)
        if total is None:
            raise ValueError("there are no usable rows to fit")
        return total


def _tree_sum(rdd: RDD, reduce_func: Callable[[T, T], T], n_bytes: int) -> T | None:
    """Tree-reduce values of about ``n_bytes`` each in a deterministic order. Return None if empty.

    Executors merge the partial sums until those remaining are small enough to collect. A large
    result therefore reaches the driver only once, regardless of the number of partitions.
    """

    def reduce_partition(
        partition_id: int, values: Iterable[T]
    ) -> Iterator[tuple[int, T]]:
        values = iter(values)
        if (first := next(values, None)) is not None:
            yield partition_id, reduce(reduce_func, values, first)

    def merge_partials(
        partition_id: int, partials: Iterable[tuple[int, T]]
    ) -> Iterator[tuple[int, T]]:
        return reduce_partition(
            partition_id,
            (value for _, value in sorted(partials, key=lambda pair: pair[0])),
        )

    partials, n_partitions = (
        rdd.mapPartitionsWithIndex(reduce_partition),
        rdd.getNumPartitions(),
    )
    fan_in = np.clip(_MAX_MERGE_BYTES // n_bytes, 2, _TREE_FAN_IN)
    while n_partitions > np.clip(_MAX_FETCH_BYTES // n_bytes, 1, _TREE_FAN_IN):
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.partitionBy(n_partitions, int).mapPartitionsWithIndex(
            merge_partials
        )
    collected = partials.collect()
    # Clean up now, or shuffle files would accumulate across passes until garbage collection.
    partials.cleanShuffleDependencies()
    return reduce(reduce_func, (value for _, value in collected)) if collected else None


@contextmanager
def packed(examples: Examples) -> Iterator[ExampleBlocks]:
    """Pack, cache and profile the examples in one pass, and unpersist the blocks on exit."""
    width, vector = examples.width, examples.vector()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values, indices, *labels = batch.filter(batch["_usable"]).columns
            labels = np.stack(
                [label.to_numpy(zero_copy_only=False) for label in labels]
            )
            block = _Block(
                to_row_batch(values, indices, width), labels, len(batch) - len(values)
            )
            yield pa.record_batch({"block": [cloudpickle.dumps(block)]})

    input_df = examples.rows.withColumn("_usable", examples.usable()).select(
        "_usable",
        *vector.parts_where(col("_usable")),
        *[
            label.cast("double").alias(f"label_{i}")
            for i, label in enumerate(examples.labels)
        ],
    )
    pickled_df = input_df.mapInArrow(pack_batches, "block binary")
    blocks = pickled_df.rdd.map(lambda row: cloudpickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield ExampleBlocks(blocks, width, len(examples.labels))
    finally:
        blocks.unpersist()


def _profile_block(block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row and value counts, sums, and each feature's smallest and negated largest values."""
    batch, labels, n_rejected = block
    label_mask = (~np.isnan(labels)).astype(float)
    sums = [
        weighted_sums_with_intercept(batch, label_mask),
        weighted_sums_with_intercept(
            batch._replace(values=batch.values**2), label_mask
        ),
        weighted_sums_with_intercept(batch, np.nan_to_num(labels)),
    ]
    extremes = np.zeros((0, 2 * batch.width))
    if batch.width <= MAX_BOUNDING_BOX_DIMS:
        features = batch.times(np.eye(batch.width)).T
        extremes = _smallest_values(np.hstack([features, -features]))
    counts = np.array([labels.shape[1], n_rejected, batch.values.size])
    return counts, np.stack(sums), extremes


def _smallest_values(*values: np.ndarray) -> np.ndarray:
    return np.sort(np.vstack(values), axis=0)[: _MAX_OUTLIER_ROWS + 1].copy()


def _merge_profiles(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1], _smallest_values(left[2], right[2])
