"""Cumulative-link (proportional odds) regression: P(grade > k) = sigmoid(features . weights - thresholds[k])."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Relative weight of the L2 term in the elastic net penalty. It makes the optimum unique and spreads weight across
# collinear features.
RIDGE = 0.3

_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 30
_MAX_STEP_HALVINGS = 40


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with `values` at the given `rows` and `columns`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseMatrix":
        return cls(*dense.nonzero(), dense[dense.nonzero()], dense.shape)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def compute_loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total negative log-likelihood and its gradients with respect to the scores and the thresholds.

    A level's probability factors into P(above its lower threshold) * P(below its upper threshold) *
    `(1 - exp(-gap))`, where `gap` is the distance between the two. The last factor keeps the thresholds ordered.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    num_levels = len(thresholds) + 1
    lower_logits = edges[levels] - scores
    upper_logits = scores - edges[levels + 1]
    lower_loss = np.logaddexp(0, lower_logits)
    upper_loss = np.logaddexp(0, upper_logits)
    lower_grad = np.exp(lower_logits - lower_loss)
    upper_grad = np.exp(upper_logits - upper_loss)
    level_counts = np.bincount(levels, minlength=num_levels)
    gap_factors = -np.expm1(-np.diff(edges))
    gap_grad = level_counts * (1 / gap_factors - 1)
    lower_totals, upper_totals = (
        np.bincount(levels, grad, num_levels) + gap_grad
        for grad in (lower_grad, upper_grad)
    )
    loss = lower_loss.sum() + upper_loss.sum() - level_counts @ np.log(gap_factors)
    return loss, upper_grad - lower_grad, lower_totals[1:] - upper_totals[:-1]


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS search direction using the two-loop recursion."""
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction = direction - alphas[-1] * delta_grad
    direction = direction * scales
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ delta_grad / (delta_grad * scales @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def _minimize(
    objective: Callable, point: np.ndarray, penalties: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Minimize a convex function plus the L1 term `penalties . |point|` using OWL-QN (Andrew and Gao, 2007).

    `objective` returns the smooth function's value and gradient. `scales` approximates the inverse Hessian diagonal.
    """
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        pseudo_grad = gradient + np.where(
            point == 0,
            np.clip(-gradient, -penalties, penalties),
            penalties * np.sign(point),
        )
        if np.abs(pseudo_grad * np.sqrt(scales)).max() < _TOLERANCE:
            return point
        orthant = np.sign(np.where(point == 0, -pseudo_grad, point))
        # Restrict the history to free coordinates; those fixed at zero would distort the curvature estimate.
        is_free = orthant != 0
        masked_history = [
            (delta_x * is_free, delta_grad * is_free) for delta_x, delta_grad in history
        ]
        step = _lbfgs_direction(
            pseudo_grad,
            deque(pair for pair in masked_history if pair[0] @ pair[1] > 0),
            scales,
        )
        for _ in range(_MAX_STEP_HALVINGS):
            trial = np.where(
                (penalties > 0) & ((point + step) * orthant < 0), 0, point + step
            )
            trial_value, trial_gradient = objective(trial)
            if trial_value + penalties @ np.abs(trial) < value + penalties @ np.abs(
                point
            ):
                history.append((trial - point, trial_gradient - gradient))
                point = trial
                value = trial_value
                gradient = trial_gradient
                break
            step /= 2
        else:
            if not history:
                return point
            history.clear()


def fit_cumulative_link(
    features: SparseMatrix,
    levels: np.ndarray,
    penalty: float,
    warm_start: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, penalizing each weight by `penalty * (|w| + RIDGE * w**2 / 2)`.

    `levels` holds each row's zero-based grade. At least two levels are required, and every level up to the highest must occur.
    `warm_start` is the result of an earlier fit on the leading feature columns.
    """
    (num_rows, num_features), cum_counts = (
        features.shape,
        np.cumsum(np.bincount(levels))[:-1],
    )
    weights, thresholds = warm_start or (
        np.zeros(0),
        np.log(cum_counts / (num_rows - cum_counts)),
    )
    weights = np.pad(weights, (0, num_features - len(weights)))
    # Centre the features so that a change in the weights needs no compensating change in the thresholds.
    means = features.column_sums(np.ones(num_rows)) / num_rows
    sum_sq_deviations = (
        np.bincount(features.columns, features.values**2, num_features)
        - num_rows * means**2
    )

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights = point[:num_features]
        cutpoints = point[num_features:]
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, point
        loss, score_grad, cutpoint_grad = compute_loss_and_gradients(
            features.row_sums(weights) - means @ weights, cutpoints, levels
        )
        weight_grad = (
            features.column_sums(score_grad)
            - means * score_grad.sum()
            + penalty * RIDGE * weights
        )
        return loss + penalty * RIDGE * weights @ weights / 2, np.append(
            weight_grad, cutpoint_grad
        )

    penalties = np.append(np.full(num_features, penalty), np.zeros(len(cum_counts)))
    scales = 1 / np.append(sum_sq_deviations + 1, np.full(len(cum_counts), num_rows))
    solution = _minimize(
        objective, np.append(weights, thresholds - means @ weights), penalties, scales
    )
    return (
        solution[:num_features],
        solution[num_features:] + means @ solution[:num_features],
    )
