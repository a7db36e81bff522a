"""Fit a cumulative logit model (McCullagh, 1980) to a sample of sparse feature vectors."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 8
# Stop when an iteration's relative decrease in loss falls below this value.
TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: flat ``columns`` and ``values``, with ``sizes`` entries per row."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        row_offsets = (np.cumsum(self.sizes) - self.sizes)[non_empty]
        sums[non_empty] = np.add.reduceat(
            weights[self.columns] * self.values, row_offsets
        )
        return sums

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, width
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Safe for infinite inputs."""
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_logit(
    features: SparseRows, labels: np.ndarray, width: int, ridge: float
) -> tuple[np.ndarray, np.ndarray, int]:
    """Maximise the L2-penalised likelihood; return the weights, thresholds and iteration count.

    ``labels`` encodes each row's grade as a zero-based class index, with no index skipped. The
    thresholds are parameterised as the first threshold and the log gaps, so they stay ascending.
    """
    n_classes = labels.max() + 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(params[width + 1 :])
        return params[:width], np.cumsum([params[width], *gaps])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        lower = edges[labels] - scores
        upper = edges[labels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid losing precision.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_edges = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_edges[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            features.weighted_sum(-grad_lower - grad_upper, width) + ridge * weights
        )
        return loss + ridge * (weights @ weights) / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    cumulative_probs = np.cumsum(np.bincount(labels, minlength=n_classes))[:-1] / len(
        labels
    )
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(width), logits[:1], np.log(np.diff(logits))]
    )
    best_params, n_iterations = _minimize_lbfgs(
        compute_loss_and_gradient, initial_params
    )
    return *unpack_params(best_params), n_iterations


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> tuple[np.ndarray, int]:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for iteration in count(1):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not improvement > TOLERANCE * loss:
            return params, iteration
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
