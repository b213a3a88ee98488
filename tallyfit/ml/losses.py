"""Exact full-batch mean losses and gradients, computed in as few data passes as possible.

A loss is called with one row of coefficients per model, the bias last, and returns each model's
mean loss and its gradient. The squared loss is half the mean squared error, so its gradient
has no factor of 2.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql.functions import when

from tallyfit.functions.matrices import RowBatch
from tallyfit.ml import quadrature
from tallyfit.ml.examples import (
    MAX_BOUNDING_BOX_DIMS,
    ExampleBlocks,
    Examples,
    weighted_sums_with_intercept,
    packed,
)
from tallyfit.operators import gram
from tallyfit.operators.usable import RowCounts

# Feature count limits for computing the Gram matrix with SQL aggregates, and for using one at all.
MAX_AGGREGATED_WIDTH = 10
MAX_GRAM_WIDTH = 1024

MAX_GRID_NODES = 2**17

# Oversize each new grid so the weights can grow and a training run needs only a few rebuilds.
_HEADROOM_FACTORS = (2.5, 1.25)
_MIN_REACH = 0.7

PointwiseLoss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Loss(Protocol):
    """An objective function that tracks its last evaluation method and number of data passes.

    The ``method`` is ``products``, ``grid`` or ``rows``.
    """

    tally: RowCounts
    method: str
    n_passes: int

    def __call__(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]: ...


def _squared_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    residuals = margins - labels
    return residuals**2 / 2, residuals


def _logistic(
    margins: np.ndarray, labels: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    exp_neg_abs = np.exp(-np.abs(margins))
    losses = np.maximum(margins, 0) + np.log1p(exp_neg_abs) - labels * margins
    return losses, np.where(margins > 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs) - labels


def _compute_margins(batch: RowBatch, coefficients: np.ndarray) -> np.ndarray:
    return batch.times(coefficients[:, :-1]) + coefficients[:, -1:]


class GramLoss(NamedTuple):
    """Squared loss for a single label, computed from the Gram matrix of (features, 1, label)."""

    products: np.ndarray
    tally: RowCounts
    n_passes: int = 1
    method: str = "products"

    def __call__(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual_coefs = np.column_stack([coefficients, -np.ones(len(coefficients))])
        gradients = residual_coefs @ self.products / self.tally.n_used
        return (
            np.maximum((gradients * residual_coefs).sum(axis=1), 0) / 2,
            gradients[:, :-1],
        )


class BlockLoss:
    """Evaluates any pointwise loss in one pass over the blocks per call, shared by all models."""

    def __init__(self, blocks: ExampleBlocks, loss_fn: PointwiseLoss):
        self.blocks = blocks
        self.tally = blocks.profile.tally
        self.method = "rows"
        self._pointwise = loss_fn
        self._n_rows = np.maximum(blocks.profile.n_rows, 1)
        # Most hash buckets of a wide model are empty; only send non-empty ones to and from tasks.
        self.occupied = np.flatnonzero(blocks.profile.sum_xx.any(axis=0))

    @property
    def n_passes(self) -> int:
        """The number of full data passes, including the one that packs rows into blocks."""
        return self.blocks.n_passes

    def __call__(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loss_fn = self._pointwise
        active_cols = self.occupied
        shape = coefficients.shape
        active_coefs = coefficients[:, active_cols]

        def compute_partial_sums(batch: RowBatch, labels: np.ndarray) -> np.ndarray:
            full_coefs = np.zeros(shape)
            full_coefs[:, active_cols] = active_coefs
            terms = loss_fn(_compute_margins(batch, full_coefs), labels)
            losses, residuals = np.where(np.isnan(labels), 0.0, terms)
            grad_sums = weighted_sums_with_intercept(batch, residuals)[:, active_cols]
            return np.column_stack([losses.sum(axis=1), grad_sums])

        means = (
            self.blocks.sum(compute_partial_sums, np.add, active_coefs.nbytes)
            / self._n_rows[:, None]
        )
        gradients = np.zeros(shape)
        gradients[:, active_cols] = means[:, 1:]
        return means[:, 0], gradients


class LogLoss(BlockLoss):
    """Log loss for labels in [0, 1].

    For low-dimensional features, the loss is summed on a quadrature grid, which matches the
    full-batch values up to rounding error without another data pass. Each call checks that the grid
    is fine enough for the current weights and rebuilds it if not. If the new grid would be too
    large, the call falls back to scanning the blocks.
    """

    def __init__(self, blocks: ExampleBlocks, max_grid_nodes: int = MAX_GRID_NODES):
        super().__init__(blocks, _logistic)
        self._max_grid_nodes = max_grid_nodes
        self._grid: quadrature.QuadratureGrid | None = None

    def __call__(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid = (
            self._grid_for(coefficients)
            if self.blocks.width <= MAX_BOUNDING_BOX_DIMS
            else None
        )
        self.method = "grid" if grid else "rows"
        if grid is None:
            return super().__call__(coefficients)
        # The loss depends on the labels only through sum(x * y), which the profile stores exactly.
        sum_xy = self.blocks.profile.sum_xy
        losses, residuals = _logistic(
            np.einsum("mf,fn->mn", coefficients, grid.nodes), 0.0
        )
        loss_sums = (grid.masses * losses).sum(axis=1) - (coefficients * sum_xy).sum(
            axis=1
        )
        grad_sums = np.einsum("mn,fn->mf", grid.masses * residuals, grid.nodes) - sum_xy
        return loss_sums / self._n_rows, grad_sums / self._n_rows[:, None]

    def _grid_for(self, coefficients: np.ndarray) -> quadrature.QuadratureGrid | None:
        radius = (self.blocks.profile.highest - self.blocks.profile.lowest) / 2
        margin_radius = np.abs(coefficients[:, :-1]).max(axis=0) * radius

        def get_required_shape(margin_radius: np.ndarray) -> np.ndarray:
            return np.where(
                radius > 0, quadrature.required_node_counts(margin_radius), 1
            )

        if self._grid and (get_required_shape(margin_radius) <= self._grid.shape).all():
            return self._grid
        for headroom in _HEADROOM_FACTORS:
            shape = get_required_shape(np.maximum(headroom * margin_radius, _MIN_REACH))
            if shape.prod() <= self._max_grid_nodes:
                self._grid = quadrature.build_grid(self.blocks, shape)
                return self._grid
        return None


@contextmanager
def log_loss_of(examples: Examples, by_rows: bool = False) -> Iterator[LogLoss]:
    """Yield the log loss function for the examples, valid within the ``with`` block."""
    with packed(examples) as blocks:
        yield LogLoss(blocks, 0 if by_rows else MAX_GRID_NODES)


@contextmanager
def squared_loss_of(examples: Examples, by_rows: bool = False) -> Iterator[Loss]:
    """Yield the squared loss function for single-label examples, valid within the ``with`` block.

    The gradient is linear in the weights, so one data pass supports any number of steps unless
    there are too many features to build a Gram matrix.
    """
    if examples.width <= MAX_AGGREGATED_WIDTH and not by_rows:
        yield _aggregated_gram_loss(examples)
        return
    with packed(examples) as blocks:
        if (
            examples.width <= MAX_GRAM_WIDTH
            and blocks.profile.tally.n_used
            and not by_rows
        ):
            gram_matrix = blocks.sum(
                _block_gram_matrix, np.add, 8 * (examples.width + 2) ** 2
            )
            yield GramLoss(gram_matrix, blocks.profile.tally, blocks.n_passes)
        else:
            yield BlockLoss(blocks, _squared_loss)


def _aggregated_gram_loss(examples: Examples) -> GramLoss:
    (label,) = examples.labels
    columns = [
        *examples.vector().elements(examples.width),
        when(examples.usable(), 1.0),
        label,
    ]
    flat_df = examples.rows.select(
        *[column.alias(f"x{i}") for i, column in enumerate(columns)]
    )
    *counts, sums = gram.compute_column_gram(flat_df, flat_df.columns).first()
    return GramLoss(gram.to_matrix(sums), RowCounts(*counts))


def _block_gram_matrix(batch: RowBatch, labels: np.ndarray) -> np.ndarray:
    columns = np.vstack(
        [batch.times(np.eye(batch.width)), np.ones_like(labels), labels]
    )
    return columns @ columns.T
