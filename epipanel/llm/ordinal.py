"""Cumulative-link regression: P(grade <= k) = sigmoid(threshold[k] - features . weights).

All grades share one weight vector (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6

# Features may be stored as single bytes, so cast only this many rows to float64 at a time.
_BLOCK_ROWS = 512


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_cumulative_logit(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with per-weight L2 penalties.

    `labels` are zero-based grades, and every grade must occur. An example's likelihood is the
    product of P(below its upper threshold), P(above its lower threshold) and `1 - exp(-gap)`, where
    `gap` is the distance between the two. The last factor keeps the thresholds ordered. The loss is
    convex and is minimized using Newton's method with step halving.
    """
    n_features = features.shape[1]
    counts = np.bincount(labels, minlength=1)
    if len(counts) < 2:
        return np.zeros(n_features), np.zeros(0)
    threshold_idx = np.arange(len(counts) - 1)
    is_upper = labels[:, None] == threshold_idx
    is_lower = labels[:, None] == threshold_idx + 1
    diff_matrix = np.diff(np.eye(len(threshold_idx)), axis=0)
    inner_counts = counts[1:-1]
    blocks = [
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(labels), _BLOCK_ROWS)
    ]

    def compute_margins(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([features[rows] @ weights for rows in blocks])[:, None]
            - thresholds
        )

    def compute_loss(weights: np.ndarray, thresholds: np.ndarray) -> float:
        gaps = diff_matrix @ thresholds
        margins = compute_margins(weights, thresholds)
        if (gaps <= 0).any():
            return np.inf
        log_loss = (
            np.logaddexp(0, margins[is_upper]).sum()
            + np.logaddexp(0, -margins[is_lower]).sum()
        )
        return (
            log_loss
            - inner_counts @ np.log(-np.expm1(-gaps))
            + penalties @ weights**2 / 2
        )

    def compute_newton_step(
        weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, float]:
        tail_probs = sigmoid(compute_margins(weights, thresholds))
        margin_grad = tail_probs * is_upper + (tail_probs - 1) * is_lower
        margin_hess = tail_probs * (1 - tail_probs) * (is_upper | is_lower)
        odds = 1 / np.expm1(diff_matrix @ thresholds)
        weight_grad = penalties * weights
        weight_hess = np.diag(penalties)
        cross_hess = 0
        for rows in blocks:
            block = features[rows].astype(float)
            scaled = block * np.sqrt(margin_hess[rows].sum(axis=1))[:, None]
            weight_grad += block.T @ margin_grad[rows].sum(axis=1)
            weight_hess += scaled.T @ scaled
            cross_hess -= block.T @ margin_hess[rows]
        gradient = np.append(
            weight_grad,
            -margin_grad.sum(axis=0) - diff_matrix.T @ (inner_counts * odds),
        )
        gap_hess = (
            diff_matrix.T @ np.diag(inner_counts * odds * (1 + odds)) @ diff_matrix
        )
        hessian = np.block(
            [
                [weight_hess, cross_hess],
                [cross_hess.T, np.diag(margin_hess.sum(axis=0)) + gap_hess],
            ]
        )
        step = np.linalg.solve(hessian, gradient)
        return step, gradient @ step

    cumulative_probs = np.cumsum(counts)[:-1] / len(labels)
    params = np.append(
        np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))
    )
    for _ in range(_MAX_ITERATIONS):
        current = tuple(np.split(params, [n_features]))
        step, squared_decrement = compute_newton_step(*current)
        if squared_decrement < _TOLERANCE * len(labels):
            return current
        while compute_loss(*np.split(params - step, [n_features])) > compute_loss(
            *current
        ):
            step /= 2
        params = params - step
    raise ArithmeticError("The ordinal regression did not converge")
