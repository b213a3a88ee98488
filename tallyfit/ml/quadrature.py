"""Fixed-size quadrature grids for summing smooth functions over low-dimensional vectors.

Within the vectors' bounding box, a smooth function equals its polynomial interpolant on a Chebyshev
grid up to rounding error. The interpolant is linear in the function's values at the nodes, so its
sum over all vectors is ``sum(mass * f(node))``, where the masses (quadrature weights) do not depend
on f. They take one data pass to compute and play the same role for the log loss as the Gram matrix
does for the squared loss. The few vectors outside the box become additional nodes, so outliers do
not widen the grid.
The error bound is in Trefethen, *Approximation Theory and Approximation Practice*, chapter 8.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.polynomial import chebyshev

from tallyfit.functions.matrices import RowBatch
from tallyfit.ml.examples import ExampleBlocks

RELATIVE_ERROR = 1e-13
_ROW_BATCH_SIZE = 512


class QuadratureGrid(NamedTuple):
    """Nodes (columns with a trailing 1), quadrature weights per model, node counts per feature."""

    nodes: np.ndarray
    masses: np.ndarray
    shape: np.ndarray


def required_node_counts(margin_radius: np.ndarray) -> np.ndarray:
    """Return the number of nodes needed along each feature.

    ``margin_radius`` is the most a feature can change the margin from the bounding box's midpoint.
    The sigmoid's nearest poles lie at +-pi * i, so the error falls by a factor of
    ``exp(asinh(pi / margin_radius))`` with each additional node.
    """
    with np.errstate(divide="ignore", over="ignore"):
        degree = np.ceil(-math.log(RELATIVE_ERROR) / np.arcsinh(np.pi / margin_radius))
    return degree + 2


def build_grid(blocks: ExampleBlocks, shape: np.ndarray) -> QuadratureGrid:
    """Build a quadrature grid with ``shape[j]`` nodes along feature j, in one data pass."""
    sizes = [int(size) for size in shape]
    midpoint = (blocks.profile.highest + blocks.profile.lowest) / 2
    radius = (blocks.profile.highest - blocks.profile.lowest) / 2
    divisor = np.where(radius > 0, radius, 1.0)
    lower = blocks.profile.lowest[:, None]
    upper = blocks.profile.highest[:, None]

    def compute_moments(
        batch: RowBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = batch.times(np.eye(batch.width))
        has_label = ~np.isnan(labels)
        in_bounds = ((features >= lower) & (features <= upper)).all(axis=0)
        scaled = (features.clip(lower, upper) - midpoint[:, None]) / divisor[:, None]
        bases = [chebyshev.chebvander(x, size - 1).T for x, size in zip(scaled, sizes)]
        factors = [(has_label & in_bounds).astype(float), *bases]
        half, total = (len(factors) + 1) // 2, 0.0
        for start in range(0, labels.shape[1], _ROW_BATCH_SIZE):
            parts = [factor[:, start : start + _ROW_BATCH_SIZE] for factor in factors]
            total += (
                reduce(_outer_per_row, parts[:half])
                @ reduce(_outer_per_row, parts[half:]).T
            )
        return total, np.vstack([features, has_label])[:, ~in_bounds]

    moments, outliers = blocks.sum(
        compute_moments, lambda a, b: (a[0] + b[0], np.hstack([a[1], b[1]]))
    )
    masses, (outlier_nodes, outlier_masses) = moments.reshape(-1, *sizes), np.split(
        outliers, [len(sizes)]
    )
    points = [chebyshev.chebpts1(size) for size in sizes]
    for axis_points in points:
        inv_vandermonde = np.linalg.inv(
            chebyshev.chebvander(axis_points, len(axis_points) - 1)
        )
        masses = np.tensordot(masses, inv_vandermonde, axes=(1, 0))
    unit_nodes = np.reshape(np.meshgrid(*points, indexing="ij"), (len(sizes), -1))
    nodes = np.hstack([midpoint[:, None] + radius[:, None] * unit_nodes, outlier_nodes])
    masses = np.hstack([masses.reshape(len(masses), -1), outlier_masses])
    return QuadratureGrid(np.vstack([nodes, np.ones(nodes.shape[1])]), masses, shape)


def _outer_per_row(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, None] * right[None]).reshape(-1, left.shape[1])
