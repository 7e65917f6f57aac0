"""Test that processing a block of synthetic rows has low memory overhead."""

import tracemalloc

import numpy as np
import pytest

from statloom.models.linear import fit_logistic_locally
from tests import brute_force


def test_logistic_fit_does_not_copy_feature_matrix():
    rng = np.random.default_rng(0)
    features = rng.random((60_000, 10))
    labels = 1.0 * (rng.random(60_000) < features[:, 0])
    tracemalloc.start()
    model = fit_logistic_locally(features, labels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < features.nbytes / 2
    expected = brute_force.fit_logistic_reference(features, labels)
    assert [model.intercept, *model.coefficients] == pytest.approx(expected, rel=1e-4)
