"""Histogram-based gradient-boosted trees (Friedman 2001; Ke et al. 2017), stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class FlatTrees(NamedTuple):
    """Complete binary trees, one per row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Values above a node's threshold go to the right child. Nodes without a split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over samples and trees, level by level."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int32)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss. ``least_weight`` is the minimum Hessian sum per leaf."""

    trees: int = 100
    depth: int = 4
    step: float = 0.1
    bins: int = 64
    ridge: float = 1.0
    least_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> FlatTrees:
        """Fit trees to labels in [0, 1]. With no training samples, the model always predicts 0.5."""
        num_internal = (1 << self.depth) - 1
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        shape = (self.trees, num_internal)
        model = FlatTrees(
            bias,
            np.zeros(shape, np.int32),
            np.full(shape, np.inf),
            np.zeros((self.trees, num_internal + 1)),
        )
        if not len(samples):
            return model
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)],
            np.min_scalar_type(self.bins),
        )
        margins = np.full(len(samples), bias)
        sample_ids = np.arange(len(samples))
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            nodes = np.zeros(len(samples), np.int64)
            for num_nodes in (1 << level for level in range(self.depth)):
                features, split_bins = self._best_splits(
                    binned, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
                model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_ids] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, num_internal + 1)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = self.step * residual_sums / (hessian_sums + self.ridge)
            margins += model.leaves[tree, nodes]
        return model

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each midway to the next distinct value. The last is infinite."""
        values = np.append(np.sort(column).astype(np.float64), np.inf)
        quantiles = values[(np.arange(1, self.bins + 1) * len(column) - 1) // self.bins]
        return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split feature and highest left-child bin per node in a level. The final bin means no split."""
        histograms = np.empty((2, num_nodes, len(binned), self.bins))
        node_offsets = nodes * self.bins
        for feature, column in enumerate(binned):
            bin_ids = node_offsets + column
            for histogram, weights in zip(histograms, (residuals, hessians)):
                histogram[:, feature] = np.bincount(
                    bin_ids, weights, num_nodes * self.bins
                ).reshape(num_nodes, self.bins)
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + self.ridge) for sums in (left, right, parent)
        )
        gains = (left_score + right_score - parent_score) * (
            np.minimum(left[1], right[1]) >= self.least_weight
        )
        gains = gains.reshape(num_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
