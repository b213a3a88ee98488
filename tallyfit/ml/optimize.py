"""Optimisers that update coefficients from gradients computed in Spark.

Coefficients have one row per model, and all models are updated together to share data passes.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tallyfit.ml.losses import LogLoss, Loss

_LBFGS_HISTORY_SIZE = 20
_MAX_BACKTRACKS = 30


class Step(NamedTuple):
    """The coefficients and per-model losses at one gradient descent step."""

    coefficients: np.ndarray
    losses: np.ndarray


def descend(
    loss: Loss, start: np.ndarray, n_steps: int, step_size: float
) -> Iterator[Step]:
    """Run full-batch gradient descent without early stopping, yielding the start and each step."""
    coefficients = start
    for _ in range(n_steps + 1):
        # Divergence causes overflow; callers detect it from the yielded values.
        with np.errstate(over="ignore", invalid="ignore"):
            losses, gradients = loss(coefficients)
            next_coefficients = coefficients - step_size * gradients
        yield Step(coefficients, losses)
        coefficients = next_coefficients


def last_step(steps: Iterator[Step]) -> Step:
    """Consume the iterator and return the final step."""
    return deque(steps, maxlen=1)[0]


class OptimizationResult(NamedTuple):
    """The final coefficients and iteration count for each model."""

    coefficients: np.ndarray
    n_iterations: list[int]


def minimize_log_loss(
    loss: LogLoss, penalty: float, max_iter: int, tolerance: float
) -> OptimizationResult:
    """Minimise ``loss + penalty / 2 * sum((weight * feature's sample stddev)^2)`` with L-BFGS.

    The bias is not penalised, and constant features keep weight 0. A model stops after
    ``max_iter`` iterations, or once its gradient norm on standardised features is within
    ``tolerance``. Optimising on standardised features keeps the iteration count low.
    """
    profile = loss.blocks.profile
    # Exclude all-zero features from the optimisation; the last column is the bias.
    active_cols = loss.occupied
    n_rows = np.maximum(profile.n_rows, 1)[:, None]
    means = profile.sum_x[:, active_cols[:-1]] / n_rows
    sum_sq = profile.sum_xx[:, active_cols[:-1]]
    centered_sum_sq = sum_sq - n_rows * means**2
    has_variance = centered_sum_sq > 1e-12 * sum_sq
    scales = np.sqrt((n_rows - 1) / np.where(has_variance, centered_sum_sq, np.inf))
    ridge = np.append(np.full(len(active_cols) - 1, penalty), 0)

    def to_original_scale(points: np.ndarray) -> np.ndarray:
        weights = points[:, :-1] * scales
        coefficients = np.zeros_like(profile.sum_x)
        coefficients[:, active_cols[:-1]] = weights
        coefficients[:, -1] = points[:, -1] - (weights * means).sum(axis=1)
        return coefficients

    states = []
    for prior in np.clip(profile.sum_xy[:, -1] / n_rows[:, 0], 1e-12, 1 - 1e-12):
        start = np.append(np.zeros(len(active_cols) - 1), np.log(prior / (1 - prior)))
        states.append(
            _LbfgsState(start, prior * (1 - prior) + ridge, max_iter, tolerance)
        )

    while not all(state.done for state in states):
        trial_points = np.stack([state.trial for state in states])
        losses, gradients = loss(to_original_scale(trial_points))
        gradients = gradients[:, active_cols]
        gradients[:, :-1] = (gradients[:, :-1] - means * gradients[:, -1:]) * scales
        gradients += ridge * trial_points
        losses += (ridge * trial_points**2).sum(axis=1) / 2
        for state, value, gradient in zip(states, losses, gradients):
            if not state.done:
                state.advance(value, gradient)
    points = np.stack([state.point for state in states])
    return OptimizationResult(
        to_original_scale(points), [state.n_iterations for state in states]
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    hessian_diag: np.ndarray,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a smooth objective with L-BFGS. The objective returns its value and gradient.

    ``hessian_diag`` is a rough estimate of the diagonal of the Hessian.
    """
    state = _LbfgsState(start, hessian_diag, max_iter, tolerance)
    while not state.done:
        state.advance(*objective(state.trial))
    return state.point


def _dot_product(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would busy-wait between short calls."""
    return np.einsum("i,i", left, right)


class _LbfgsState:
    """Ask-and-tell state for one L-BFGS run: the caller evaluates the objective at ``trial``."""

    def __init__(
        self,
        start: np.ndarray,
        hessian_diag: np.ndarray,
        max_iter: int,
        tolerance: float,
    ):
        self.point = self.trial = start
        self.n_iterations = 0
        self.done = False
        self._curvature = hessian_diag
        self._max_iter = max_iter
        self._tolerance = tolerance
        self._value, self._gradient = np.inf, None
        self._memory: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )
        self._backtracks = 0

    def advance(self, value: float, gradient: np.ndarray) -> None:
        """Accept the trial point if it meets the Armijo condition, and choose the next one."""
        if self._gradient is not None:
            delta_x = self.trial - self.point
            delta_grad = gradient - self._gradient
            slope = _dot_product(self._gradient, delta_x)
            if not value <= self._value + 1e-4 * slope + 1e-13:
                quadratic_step = -slope / (2 * (value - self._value - slope))
                self.trial = (
                    self.point + np.fmin(np.fmax(quadratic_step, 0.1), 0.5) * delta_x
                )
                self._backtracks += 1
                self.done = self._backtracks > _MAX_BACKTRACKS
                return
            if (curvature := _dot_product(delta_x, delta_grad)) > 0:
                self._memory.append((delta_x, delta_grad, curvature))
            self.n_iterations += 1
        self.point, self._value, self._gradient, self._backtracks = (
            self.trial,
            value,
            gradient,
            0,
        )
        converged = _dot_product(gradient, gradient) <= self._tolerance**2
        self.done = converged or self.n_iterations >= self._max_iter
        if not self.done:
            self.trial = self.point - self._newton_step()

    def _newton_step(self) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
        step, alphas = self._gradient.copy(), []
        for delta_x, delta_grad, curvature in reversed(self._memory):
            alphas.append(_dot_product(delta_x, step) / curvature)
            step -= alphas[-1] * delta_grad
        step /= self._curvature
        if self._memory:
            _, delta_grad, curvature = self._memory[-1]
            step *= curvature / _dot_product(delta_grad, delta_grad / self._curvature)
        for (delta_x, delta_grad, curvature), alpha in zip(
            self._memory, reversed(alphas)
        ):
            step += (alpha - _dot_product(delta_grad, step) / curvature) * delta_x
        return step
