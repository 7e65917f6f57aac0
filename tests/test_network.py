"""Test the library's neural network training on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from statloom.functions.numeric import seeded_uniform
from statloom.models.descent import TRIALS, minimise
from statloom.models.examples import Examples, packed_totals, with_vectors
from statloom.models.network import VALIDATION_FRACTION, Network, fit_network

SCHEMA = "id long, features array<double>, label double"
RNG = np.random.default_rng(0)
FEATURES = np.c_[RNG.random(1500), RNG.random(1500) < 0.3, RNG.random(1500)]
LABELS = 1.0 * (RNG.random(1500) < abs(FEATURES[:, 0] - FEATURES[:, 1]))


def test_packed_totals_match_numpy(frame):
    with Examples(frame(zip(range(1500), FEATURES, LABELS), SCHEMA), "id") as dataset:
        with packed_totals(
            dataset.rows, dataset.blocks, lambda features, labels: (features.T, labels)
        ) as aggregate:
            assert aggregate(np.matmul) == pytest.approx(LABELS @ FEATURES, rel=1e-12)


def test_training_matches_spark_ml(frame):
    with Examples(frame(zip(range(1500), FEATURES, LABELS), SCHEMA), "id") as dataset:
        actual = fit_network(dataset, units=6, max_iterations=20, tolerance=0, seed=1)
        train_df = with_vectors(dataset.rows).filter(
            seeded_uniform(1, "id") >= VALIDATION_FRACTION
        )
        expected = MultilayerPerceptronClassifier(
            layers=[3, 6, 2], maxIter=20, seed=1
        ).fit(train_df)
    assert actual.predict(FEATURES) == pytest.approx(
        Network.from_spark(expected).predict(FEATURES), abs=1e-7
    )


def test_line_search_stops_after_max_trials_on_unbounded_loss():
    calls = []

    def linear_objective(weights):
        calls.append(weights)
        return -weights.sum(), -np.ones(1)

    assert (
        minimise(linear_objective, np.zeros(1), 5) == 0
        and len(calls) == 1 + TRIALS == 11
    )
