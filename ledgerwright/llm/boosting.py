"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, where node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities, vectorizing each level over all samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimizing log loss with Newton steps. With no samples it predicts 0.5."""
    bin_edges = [_compute_bin_edges(column, params.bins) for column in samples.T]
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(labels), bias)
    trees = []
    for _ in range(params.trees):
        probability = _sigmoid(margin)
        gradient, hessian = probability - labels, probability * (1 - probability)
        features, split_bins, leaf = _grow_tree(binned, gradient, hessian, params)
        grad_sum, hess_sum = (
            np.bincount(leaf, stat, 2**params.depth) for stat in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += leaf_values[leaf]
        trees.append((features, np.array(bin_edges)[features, split_bins], leaf_values))
    return TreeEnsemble(bias, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    edges = np.full(n_bins, np.inf)
    if len(values):
        distinct = np.append(np.unique(values).astype(np.float64), np.inf)
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(np.searchsorted(distinct, quantiles))
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
):
    """Grow one tree level by level.

    Return each internal node's split feature and split bin (the highest bin that goes left), and
    each sample's leaf index.
    """
    sample_idx = np.arange(binned.shape[1])
    node = np.zeros_like(sample_idx)
    features, split_bins = [], []
    for level in range(params.depth):
        hist_indices = binned + node * params.bins
        left_grad, left_hess = (
            _cumulative_histogram(hist_indices, stat, 2**level, params)
            for stat in (gradient, hessian)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + params.l2) + right_grad**2 / (
            right_hess + params.l2
        )
        # The last bin sends every sample left (no split); prefer it unless a split has higher gain.
        gain[..., -1] += 1e-9
        feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), params.bins
        )
        features.append(feature)
        split_bins.append(split_bin)
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
    return np.concatenate(features), np.concatenate(split_bins), node


def _cumulative_histogram(
    hist_indices: np.ndarray, values: np.ndarray, n_nodes: int, params: BoostingParams
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, values, n_nodes * params.bins) for indices in hist_indices
    ]
    by_node = np.reshape(
        histograms, (len(hist_indices), n_nodes, params.bins)
    ).swapaxes(0, 1)
    return by_node.cumsum(axis=2, dtype=np.float64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
