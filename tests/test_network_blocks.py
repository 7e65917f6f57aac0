"""Test the columnar blocks read in each network training pass, using synthetic data."""

import numpy as np
import pytest

from statloom.functions.arrow import pack_arrays
from statloom.models.network import STACK_ROWS, Network, _to_columnar_block

ROWS, UNITS = 20_003, 5


def block(cardinality, n_numeric=10):
    """Return random features (numeric columns of bounded cardinality plus 44 one-hot columns) and binary labels."""
    rng = np.random.default_rng(0)
    numeric_features = rng.integers(0, cardinality, (ROWS, n_numeric)) / cardinality
    return np.c_[
        numeric_features, np.eye(44)[rng.integers(0, 44, ROWS)]
    ], 1.0 * rng.integers(0, 2, ROWS)


def test_binary_and_low_cardinality_features_pack_compactly():
    assert len(pack_arrays(*_to_columnar_block(*block(2000)))) < 32 * ROWS


@pytest.mark.parametrize("levels, measures", [(2000, 10), (10**12, 10), (2, 0)])
def test_loss_and_gradient_match_dense_reference(levels, measures):
    features, labels = block(levels, measures)
    inputs = np.c_[features, np.ones(ROWS)]
    rng = np.random.default_rng(1)
    network = Network(
        rng.normal(size=(inputs.shape[1], UNITS)), rng.normal(size=UNITS + 1)
    )
    stack_ids = np.arange(ROWS) // STACK_ROWS
    row_weights = 1 / np.bincount(stack_ids)[stack_ids]
    probability = network.predict(features)
    loss = -row_weights @ np.log(np.where(labels, probability, 1 - probability))
    activations = 1 / (1 + np.exp(-inputs @ network.hidden))
    errors = (probability - labels) * row_weights
    hidden_grad = inputs.T @ (
        np.outer(errors, network.output[:-1]) * activations * (1 - activations)
    )
    output_grad = errors @ np.c_[activations, np.ones(ROWS)]
    expected = np.r_[
        stack_ids[-1] + 1,
        loss,
        hidden_grad.ravel(),
        np.c_[-output_grad, output_grad].ravel(),
    ]
    assert network.loss_sums(*_to_columnar_block(features, labels)) == pytest.approx(
        expected, abs=1e-10
    )
