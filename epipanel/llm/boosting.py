"""Small gradient-boosted decision trees, fitted on a sample and evaluated in SQL.

Splits and leaves follow the second-order method of Chen and Guestrin (2016) for logistic loss.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from epipanel.llm.ordinal import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal node that routes rows with `feature <= threshold` to `low`. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Split | float]:
    """Fit trees whose outputs sum to the log-odds. Features must be small non-negative integers."""

    def grow(rows: np.ndarray, levels: int) -> Split | float:
        if levels and (
            split := _find_best_split(features[rows], gradients[rows], hessians[rows])
        ):
            is_low = features[rows, split[0]] <= split[1]
            return Split(
                *split, grow(rows[is_low], levels - 1), grow(rows[~is_low], levels - 1)
            )
        return float(
            -learning_rate
            * gradients[rows].sum()
            / (hessians[rows].sum() + _L2_PENALTY)
        )

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        trees.append(grow(np.arange(len(labels)), depth))
        log_odds += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each row by summing the tree outputs."""

    def predict_tree(tree: Split | float) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        is_low = features[:, tree.feature] <= tree.threshold
        return np.where(is_low, predict_tree(tree.low), predict_tree(tree.high))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_as_sql(trees: Sequence[Split | float], features: str) -> str:
    """Build a SQL expression equivalent to `predict` over the array named `features`."""

    def to_sql(tree: Split | float) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        is_low = f"{features}[{tree.feature}] <= {tree.threshold}"
        return f"if({is_low}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def _find_best_split(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the highest-gain `(feature, threshold)`, or None if its gain is below `_MIN_GAIN`."""
    n_features = features.shape[1]
    n_bins = features.max(initial=0) + 1
    bin_indices = (features + np.arange(n_features) * n_bins).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_indices, np.repeat(weights, n_features), n_features * n_bins
        )
        return histogram.reshape(n_features, n_bins).cumsum(axis=1)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    low_grad = cumulative_histogram(gradients)
    low_hess = cumulative_histogram(hessians)
    gains = score(low_grad, low_hess) + score(
        gradients.sum() - low_grad, hessians.sum() - low_hess
    )
    if gains.max() - score(gradients.sum(), hessians.sum()) < _MIN_GAIN:
        return None
    return divmod(int(gains.argmax()), int(n_bins))
