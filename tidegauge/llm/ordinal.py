"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980) on sparse rows.

``P(grade >= g) = sigmoid(weights . features - thresholds[g - 1])``: all grades share the weights, and the thresholds
are increasing. The model is fitted by minimising the penalised negative log-likelihood with L-BFGS.
"""

from collections.abc import Callable

import numpy as np

from tidegauge.llm.arrays import list_offsets

_HISTORY_SIZE = 8
_THRESHOLD_PENALTY = 0.01
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _thresholds(free_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log increments) to increasing thresholds."""
    return np.cumsum(np.concatenate([free_params[:1], np.exp(free_params[1:])]))


def negative_log_likelihood(
    scores: np.ndarray, free_params: np.ndarray, levels: np.ndarray
) -> tuple:
    """Return the loss and its gradients with respect to the scores and the unconstrained threshold parameters."""
    cutpoints = np.concatenate([[-np.inf], _thresholds(free_params), [np.inf]])
    upper = cutpoints[levels + 1] - scores
    lower = cutpoints[levels] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
    grad_lower = sigmoid(lower) + 1 / gap_factor - 1
    grad_cutpoints = np.bincount(levels + 1, grad_upper, len(cutpoints)) + np.bincount(
        levels, grad_lower, len(cutpoints)
    )
    grad_free = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(free_params[1:])]
    )
    return losses.sum(), -grad_upper - grad_lower, grad_free


def _minimise(objective: Callable, params: np.ndarray, max_iter: int) -> np.ndarray:
    (loss, gradient), history = objective(params), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / max(np.linalg.norm(gradient), 1), gradient)
        )
        direction = direction * (step @ grad_diff / max(grad_diff @ grad_diff, 1e-300))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for _ in range(30):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        else:
            return params
        if direction @ (new_gradient - gradient) > 0:
            history = [
                *history[1 - _HISTORY_SIZE :],
                (direction, new_gradient - gradient),
            ]
        params = params + direction
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            break
    return params


def fit_cumulative_link(
    columns: np.ndarray,
    values: np.ndarray,
    sizes: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-column weights and the thresholds. Row i has ``sizes[i]`` entries (at least one) and a 0-based level."""
    n_features = int(columns.max()) + 1
    row_starts = list_offsets(sizes)[:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        free_params = params[n_features:]
        scores = np.add.reduceat(weights.take(columns) * values, row_starts)
        with np.errstate(all="ignore"):
            loss, grad_scores, grad_free = negative_log_likelihood(
                scores, free_params, levels
            )
        grad_weights = np.bincount(
            columns, np.repeat(grad_scores, sizes) * values, n_features
        )
        loss += (
            penalty * (weights @ weights)
            + _THRESHOLD_PENALTY * (free_params @ free_params)
        ) / 2
        return loss, np.concatenate(
            [
                grad_weights + penalty * weights,
                grad_free + _THRESHOLD_PENALTY * free_params,
            ]
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    cutpoints = np.log(cumulative_probs / (1 - cumulative_probs))
    fitted = _minimise(
        objective,
        np.concatenate(
            [np.zeros(n_features), cutpoints[:1], np.log(np.diff(cutpoints))]
        ),
        max_iter,
    )
    return fitted[:n_features], _thresholds(fitted[n_features:])
