"""Test model fitting and explanation on synthetic data with known ground truth."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from statloom.models.examples import Examples, with_vectors
from statloom.models.images import CHANNEL_STDS, CHANNEL_MEANS, preprocess_image
from statloom.models.linear import fit_logistic
from statloom.models.network import Network, fit_network
from statloom.models.shapley import fit_explainer
from statloom.models.trees import extract_trees
from tests import brute_force

SCHEMA = "id long, features array<double>, label double"
RNG = np.random.default_rng(0)
FEATURES = np.c_[RNG.random((600, 3)), np.zeros(600)]
LABELS = ((FEATURES[:, 0] > 0.4) ^ (FEATURES[:, 1] > 0.7)).astype(float)


@pytest.fixture(scope="module")
def examples(frame):
    with Examples(
        frame(zip(range(600), FEATURES, LABELS), SCHEMA), "id", blocks=5
    ) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def boosted(examples):
    return GBTClassifier(maxIter=3, maxDepth=3, seed=1).fit(with_vectors(examples.rows))


def test_tree_aggregation_matches_direct_sum(examples):
    for sums_per_task in (2, 128):
        total = examples.total(lambda features, *_: features.sum(axis=0), sums_per_task)
        assert total == pytest.approx(FEATURES.sum(axis=0))


@pytest.mark.parametrize(
    "labels",
    [LABELS, 1.0 * (FEATURES[:, 0] > 0.5), 1.0 * (np.arange(600) == 7)],
    ids=["noisy", "separable", "rare"],
)
def test_logistic_fit_converges_on_unscaled_features(frame, labels):
    features = FEATURES * [1e3, 1, 1e5, 1]
    with Examples(frame(zip(range(600), features, labels), SCHEMA), "id") as dataset:
        model = fit_logistic(dataset)
    assert [model.intercept, *model.coefficients] == pytest.approx(
        brute_force.fit_logistic_reference(features, labels), rel=1e-4
    )
    assert model.coefficients[-1] == 0


def test_logistic_fit_returns_none_for_single_class(examples):
    assert (
        fit_logistic(examples, teacher=lambda features: np.ones(len(features))) is None
    )


def test_extracted_trees_match_spark_predictions(spark, examples, boosted):
    predictions = boosted.transform(with_vectors(examples.rows)).collect()
    actual = extract_trees(spark, boosted, 2.0).probability(
        np.array([row["features"] for row in predictions])
    )
    assert actual == pytest.approx([row["probability"][1] for row in predictions])


def test_shapley_values_equal_mean_contribution_over_all_permutations(
    spark, examples, boosted
):
    trees = extract_trees(spark, boosted, 2.0)
    explainer = fit_explainer(trees, examples.rows)
    assert explainer.base_value == pytest.approx(trees.predict(FEATURES).mean())
    for row, actual in zip(FEATURES[:5], explainer.attributions(FEATURES[:5])):
        expected = np.zeros(4)
        for order in permutations(range(4)):
            perturbed = FEATURES.copy()
            for feature in order:
                previous_mean = trees.predict(perturbed).mean()
                perturbed[:, feature] = row[feature]
                expected[feature] += (
                    trees.predict(perturbed).mean() - previous_mean
                ) / 24
        assert actual == pytest.approx(expected, abs=1e-12)


def test_extracted_network_matches_spark_predictions(examples):
    model = MultilayerPerceptronClassifier(layers=[4, 5, 2], maxIter=3, seed=1).fit(
        with_vectors(examples.rows)
    )
    predictions = model.transform(with_vectors(examples.rows)).collect()
    actual = Network.from_spark(model).predict(
        np.array([row["features"] for row in predictions])
    )
    assert actual == pytest.approx([row["probability"][1] for row in predictions])


def test_network_learns_nonlinear_boundary_and_is_deterministic(examples):
    first, second = (
        fit_network(examples, units=32, max_iterations=80, tolerance=1e-6, seed=1)
        for _ in range(2)
    )
    assert np.mean((first.predict(FEATURES) > 0.5) == LABELS) > 0.93
    assert np.array_equal(first.hidden, second.hidden) and np.array_equal(
        first.output, second.output
    )


def test_images_are_cropped_reordered_and_normalised():
    pixels = np.zeros((4, 12, 3), dtype=np.uint8)
    pixels[:, 2:10] = (255, 0, 51)
    actual = preprocess_image(4, 12, 3, pixels.tobytes(), side=6)
    expected = (np.array([0.2, 0, 1]) - CHANNEL_MEANS) / CHANNEL_STDS
    assert actual.shape == (3, 6, 6) and np.allclose(
        actual, expected[:, None, None], atol=1e-5
    )
