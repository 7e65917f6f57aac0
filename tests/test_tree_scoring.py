"""Test chunked scoring of boosted trees on synthetic rows."""

import tracemalloc

import numpy as np

from statloom.models.trees import TreeEnsemble


def test_scores_unbalanced_and_single_leaf_trees_with_low_peak_memory():
    children = np.array([[1, 2], [1, 1], [3, 4], [3, 3], [4, 4], [5, 5]])
    split_features = np.array([0, 0, 1, 0, 0, 0])
    node_values = np.array([0.0, 1, 0, 2, 3, 10])
    ensemble = TreeEnsemble(
        np.array([0, 5]),
        split_features,
        np.full(6, 0.5),
        children,
        node_values,
        depth=2,
    )
    features = np.random.default_rng(0).integers(0, 3, (200_000, 2)) / 2
    tracemalloc.start()
    predictions = ensemble.predict(features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(
        predictions, np.where(features[:, 0] > 0.5, 12 + (features[:, 1] > 0.5), 11)
    )
    assert peak_bytes < 2 * predictions.nbytes
