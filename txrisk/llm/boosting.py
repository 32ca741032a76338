"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and laid out as a heap: the children of node `n` are `2n + 1` and `2n + 2`.
A node that does not split has an infinite threshold and sends all rows to the left. Scoring
therefore takes one array lookup per level, vectorised over all rows and trees.
"""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is the L2 penalty added to each leaf's Hessian sum."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 64
    min_leaf_rows: int = 3
    ridge: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble. `features`, `thresholds` and `leaves` each have one row per tree."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit one tree per Newton step to minimise log loss. With no rows, the model predicts 0.5."""
    n_internal = (1 << params.depth) - 1
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    features = np.zeros((params.n_trees, n_internal), np.intp)
    thresholds = np.full((params.n_trees, n_internal), np.inf)
    leaves = np.zeros((params.n_trees, n_internal + 1))
    if not len(rows):
        return TreeEnsemble(base_margin, features, thresholds, leaves)

    edges = np.array([_bin_edges(values, params.n_bins) for values in rows.T])
    bins = np.array(
        [np.searchsorted(col_edges, values) for col_edges, values in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), base_margin)
    row_indices = np.arange(len(rows))
    for tree in range(params.n_trees):
        predicted = sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.intp)
        for level in range(params.depth):
            width = 1 << level
            feature, split_bin = _best_splits(
                bins, nodes, width, gradients, hessians, params
            )
            features[tree, width - 1 : 2 * width - 1] = feature
            thresholds[tree, width - 1 : 2 * width - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, n_internal + 1) for w in (gradients, hessians)
        )
        leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        margins += leaves[tree, nodes]
    return TreeEnsemble(base_margin, features, thresholds, leaves)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, placed midway between adjacent distinct values."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.n_bins
    flat_bins = bins + nodes * n_bins

    def sum_by_side(weights: np.ndarray | None) -> np.ndarray:
        """Sum `weights` by side (left, right, parent), node, feature and split bin."""
        histograms = np.array(
            [np.bincount(idx, weights, n_nodes * n_bins) for idx in flat_bins]
        )
        left = histograms.reshape(-1, n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)
        parent = np.broadcast_to(left[..., -1:], left.shape)
        return np.array([left, parent - left, parent])

    left, right, parent = sum_by_side(gradients) ** 2 / (
        sum_by_side(hessians) + params.ridge
    )
    is_valid_split = sum_by_side(None).min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid_split, left + right - parent, 0).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, n_bins - 1)
