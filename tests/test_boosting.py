"""Tests for gradient boosting with feature bundling on blocks of synthetic rows."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from statloom.models import boosting, trees
from statloom.models.examples import Examples, with_vectors
from statloom.models.trees import fit_boosted_classifier, extract_trees


def cells(count):
    """Generate labelled rows with three numeric features, a constant and twelve one-hot features."""
    rng = np.random.default_rng(0)
    categories = rng.integers(0, 12, count)
    features = np.c_[
        rng.random((count, 2)),
        rng.integers(-5, 60, count),
        np.zeros(count),
        np.eye(12)[categories],
    ]
    return features, 1.0 * (
        rng.random(count) < features[:, 0] * (0.4 + 0.6 * (categories % 3 == 0))
    )


@pytest.mark.parametrize("count", [900, 30_000])
def test_predictions_match_spark_ml(spark, frame, monkeypatch, count):
    monkeypatch.setattr(trees, "FEWEST_BUNDLED_ROWS", 0)
    features, labels = cells(count)
    df = frame(
        zip(range(count), features, labels),
        "id long, features array<double>, label double",
    )
    with Examples(df, "id") as examples:
        model = fit_boosted_classifier(
            examples, trees=7, depth=3, step_size=0.2, seed=3
        )
        spark_model = GBTClassifier(maxIter=7, maxDepth=3, stepSize=0.2, seed=3).fit(
            with_vectors(examples.rows)
        )
    assert model.predict(features) == pytest.approx(
        extract_trees(spark, spark_model, 2.0).predict(features), abs=1e-10
    )


def test_feature_bundling_is_compact_and_preserves_bins():
    features, labels = cells(20_000)
    bin_edges = [boosting._bin_edges(column, len(column)) for column in features.T]
    _, codes, bundle_ids, bin_lookups = boosting._bundle_features(
        bin_edges, features, labels
    )
    assert len(codes) == 2
    for edges, column, bundle_id, bin_lookup in zip(
        bin_edges, features.T, bundle_ids, bin_lookups, strict=True
    ):
        assert np.array_equal(
            bin_lookup[codes[bundle_id]], np.searchsorted(edges, column)
        )
