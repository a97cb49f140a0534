"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

All trees are complete and have the same depth, so the children of node n are 2n + 1 and 2n + 2. Prediction
is vectorized over rows and trees, with a few array lookups per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Split features, thresholds and leaf log odds for each tree. Values above a threshold go to the right child."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(
            self.prior + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no training rows, the model always predicts 0.5."""
    n_trees = params.trees if len(rows) else 0
    n_internal_nodes = 2**params.depth - 1
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_internal_nodes), np.intp),
        thresholds=np.zeros((n_trees, n_internal_nodes)),
        leaves=np.zeros((n_trees, n_internal_nodes + 1)),
    )
    edges = np.array([_bin_edges(values, params.bins) for values in rows.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    log_odds = np.full(len(rows), model.prior)
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probability = sigmoid(log_odds)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node = np.zeros(len(rows), np.intp)  # node index within the current level
        for level in range(params.depth):
            feature, last_left_bin = _best_splits(
                binned, node, 2**level, gradient, hessian, params
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice] = feature
            model.thresholds[tree, level_slice] = edges[feature, last_left_bin]
            node = 2 * node + (binned[feature[node], row_indices] > last_left_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, values, n_internal_nodes + 1)
            for values in (gradient, hessian)
        )
        model.leaves[tree] = (
            -params.learning_rate * gradient_sum / (hessian_sum + params.l2)
        )
        log_odds += model.leaves[tree, node]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent distinct values. The last and any unused edges are infinite.

    Most edges are placed at quantiles. The widest gaps also get an edge, since they tend to separate rare kinds of rows.
    """
    distinct, counts = np.unique(values, return_counts=True)
    n_gap_edges = n_bins // 8
    quantile = (
        np.cumsum(counts[:-1]) * (n_bins - n_gap_edges - 1) // max(len(values), 1)
    )
    indices = np.union1d(
        np.flatnonzero(np.diff(quantile, prepend=-1)),
        np.argsort(-np.diff(distinct))[:n_gap_edges],
    )
    edges = (distinct[indices] + distinct[indices + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's feature and bin for each node in a level, using the last bin if no split has any gain."""
    histogram_indices = node * params.bins + binned

    def sum_by_side(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, n_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(len(binned), n_nodes, -1).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left])

    score = (sum_by_side(gradient) ** 2 / (sum_by_side(hessian) + params.l2)).sum(
        axis=0
    )
    is_valid_split = (sum_by_side(None) >= params.min_leaf_rows).all(axis=0)
    gain = np.where(is_valid_split, score - score[:, :, -1:], 0).reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, last_left_bin, params.bins - 1)
