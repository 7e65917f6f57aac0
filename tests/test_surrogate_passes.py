"""Test how many times the teacher model scores synthetic rows when fitting a logistic surrogate."""

import numpy as np
import pytest

from statloom.models.examples import Examples
from statloom.models.linear import fit_logistic
from tests import brute_force


def test_teacher_model_scores_each_row_once(spark, frame):
    rng = np.random.default_rng(0)
    rows_scored = spark.sparkContext.accumulator(0)
    features = np.c_[
        rng.random(500) < 0.3,
        rng.random(500),
        rng.integers(0, 3, 500),
        rng.random(500) < 0.5,
    ]

    def predict_proba(batch):
        return (batch[:, 0] + batch[:, 1] + np.sin(40 * batch[:, 1])) / 2

    def predict_and_count(batch):
        rows_scored.add(len(batch))
        return predict_proba(batch)

    df = frame(
        zip(range(500), features, [0] * 500),
        "id long, features array<double>, label int",
    )
    with Examples(df, "id") as examples:
        model = fit_logistic(examples, predict_and_count)
    assert rows_scored.value == 500
    expected_coefficients = brute_force.fit_logistic_reference(
        features, 1.0 * (predict_proba(features) > 0.5)
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(
        expected_coefficients, rel=1e-4
    )
