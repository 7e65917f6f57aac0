"""Tests for training forest cover models from files, saving them and explaining the saved models."""

import numpy as np
import pandas as pd
import pytest

from statloom.plans import cover, explanations
from statloom.plans.cover import FEATURES
from statloom.sources.outputs import current
from tests import brute_force

STRONGEST_FEATURE = "elevation"


@pytest.fixture(scope="module")
def output(spark, table, tmp_path_factory):
    """Return a function that loads the test scores or a saved explanation by name."""
    tmp_dir = tmp_path_factory.mktemp("cover")
    cells_path = str(tmp_dir / "cells.csv")
    model_path = str(tmp_dir / "model")
    table("forest_cover").astype("Int64").to_csv(cells_path, index=False)
    scores = cover.train_models(spark, cells_path, model_path).toPandas()
    explanations.explain_models(spark, cells_path, model_path, str(tmp_dir))
    return lambda name: (
        scores
        if name == "scores"
        else pd.read_parquet(current(spark, f"{tmp_dir}/{name}"))
    )


def scaled_cells(table):
    """Return the training and test sets, min-max scaled using the training set."""
    cells = table("forest_cover").dropna().set_index("cell_id").sort_index()
    training = cells[cells.index % 5 != 0]
    scaled = (
        (cells - training.min()) / (training.max() - training.min()).replace(0, np.nan)
    ).fillna(0)
    return scaled.loc[training.index], scaled.drop(training.index)


def get_correlation_sign(table):
    return np.sign(
        table("forest_cover")[[STRONGEST_FEATURE, "cover_type"]].corr().iloc[0, 1]
    )


def test_random_split_is_scaled_using_training_statistics(run, table):
    actual = run(cover.cover_split_scale).set_index("cell_id").sort_index()
    cells = table("forest_cover").dropna().set_index("cell_id").sort_index()[FEATURES]
    training = cells[~actual["is_test"]]
    expected = (
        (cells - training.min()) / (training.max() - training.min()).replace(0, np.nan)
    ).fillna(0)
    assert np.allclose(np.stack(actual["scaled"]), expected)
    assert actual["is_test"].mean() == pytest.approx(0.2, abs=2 / len(actual) ** 0.5)


def test_held_out_auc_and_log_loss_for_all_models(output):
    assert output("scores")["model_name"].nunique() == 3
    for _, scores in output("scores").groupby("model_name"):
        assert brute_force.auc(scores["cover_type"], scores["probability"]) > 0.75
        assert np.allclose(
            scores["log_loss"],
            -np.log(abs(1 - scores["cover_type"] - scores["probability"])).mean(),
        )


def test_coefficients_and_effects_match_reference_fit(output, table):
    training, test = scaled_cells(table)
    expected_coefficients = brute_force.fit_logistic_reference(
        training[FEATURES], training["cover_type"]
    )
    actual = output("coefficients").set_index("term")["coefficient"]
    assert actual[explanations.TERMS].tolist() == pytest.approx(
        expected_coefficients, rel=1e-3
    )
    effects = output("linear_effects").sort_values("cell_id")
    assert np.allclose(
        np.stack(effects["effects"]),
        test[FEATURES] * expected_coefficients[1:],
        atol=1e-5,
    )
    assert np.allclose(
        effects["probability"],
        brute_force.sigmoid(effects["intercept"] + effects["effects"].map(sum)),
    )


def test_permutation_importance_uses_per_model_baseline_loss(output):
    actual = output("permutation_importance")
    losses = output("scores").groupby("model_name")["log_loss"].first()
    assert len(actual) == 108 and np.allclose(
        actual["base_loss"], losses[actual["model_name"]], rtol=1e-9
    )
    assert actual[actual["feature"] == STRONGEST_FEATURE]["place"].tolist() == [1, 1]


def test_partial_dependence_matches_strongest_feature_correlation(output, table):
    actual = output("partial_dependence").sort_values("point_no")
    test = table("forest_cover").dropna().query("cell_id % 5 == 0")
    assert len(actual) == 400
    for _, curve in actual[actual["feature"] == STRONGEST_FEATURE].groupby(
        "model_name"
    ):
        assert np.allclose(
            curve["grid_value"],
            np.linspace(*test[STRONGEST_FEATURE].quantile([0.05, 0.95]), 20),
        )
        assert (
            curve["mean_probability"].diff().sum() * get_correlation_sign(table) > 0.2
        )


def test_global_surrogates_have_high_fidelity(output, table):
    actual = output("global_surrogate")
    assert len(actual) == 110 and (actual["fidelity"] > 0.8).all()
    assert (
        np.sign(actual[actual["term"] == STRONGEST_FEATURE]["coefficient"])
        == get_correlation_sign(table)
    ).all()


def test_shapley_values_sum_to_boosted_prediction(output):
    actual = output("shapley_values").sort_values("cell_id")
    attributions = np.stack(actual["attributions"])
    gbt_scores = (
        output("scores").query("model_name == 'boosted'").sort_values("cell_id")
    )
    assert np.allclose(
        brute_force.sigmoid(actual["base_value"] + attributions.sum(axis=1)),
        gbt_scores["probability"],
    )
    assert FEATURES[np.abs(attributions).mean(axis=0).argmax()] == STRONGEST_FEATURE


def test_local_surrogate_explains_first_test_row(output):
    actual = output("local_surrogate")
    first_row = (
        output("scores").query("model_name == 'neural'").sort_values("cell_id").iloc[0]
    )
    assert sorted(actual["place"]) == list(range(1, 55)) and set(actual["cell_id"]) == {
        first_row["cell_id"]
    }
    assert (
        np.allclose(actual["model_probability"], first_row["probability"])
        and actual["fit_r2"].between(0.7, 1).all()
    )
    assert actual.set_index("feature").loc[STRONGEST_FEATURE, "place"] == 1


def test_discretised_surrogates_approximate_neural_model_on_quartile_bins(
    output, table
):
    actual = output("discretised_surrogate").sort_values("cell_id")
    cells = table("forest_cover").dropna().set_index("cell_id").sort_index()[FEATURES]
    training = cells[cells.index % 5 != 0]
    bins = cells[cells.index % 5 == 0].copy()
    for name in cover.NUMERIC_FEATURES:
        bins[name] = sum(
            bins[name] > edge
            for edge in set(training[name].quantile([0.25, 0.5, 0.75]))
        )
    assert np.array_equal(np.stack(actual["bins"]), bins)
    neural_scores = (
        output("scores").query("model_name == 'neural'").sort_values("cell_id")
    )
    assert np.allclose(actual["probability"], neural_scores["probability"])
    weights = np.stack(actual["weights"])
    assert (
        np.corrcoef(actual["intercept"] + weights.sum(axis=1), actual["probability"])[
            0, 1
        ]
        > 0.5
    )
    assert FEATURES[np.abs(weights[:, :10]).mean(axis=0).argmax()] == STRONGEST_FEATURE
    assert not weights[:, cells.nunique() == 1].any()
