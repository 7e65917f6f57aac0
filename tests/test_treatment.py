"""Test model-based treatment effect estimates against in-memory reference fitting and matching."""

import numpy as np
import pytest

from statloom.plans import treatment
from statloom.plans.treatment import COMMON_CAUSES, COVARIATES
from tests.brute_force import fit_logistic_reference, sigmoid, with_intercept


def load_units(table):
    return table("job_training").dropna().set_index("unit_id").sort_index()


def fit_least_squares(units, columns):
    return np.linalg.lstsq(with_intercept(units[columns]), units["re78"])[0]


def check_matching(actual, units, covariates, groups_to_match, caliper):
    actual = actual.set_index("unit_id").sort_index()
    expected = sigmoid(
        with_intercept(units[covariates])
        @ fit_logistic_reference(units[covariates], units["treat"])
    )
    assert np.allclose(actual["propensity"], expected, rtol=1e-5, atol=0)
    assert actual[~actual["treat"].isin(groups_to_match)]["matched_id"].isna().all()
    for group in groups_to_match:
        focal, candidates = (
            actual[actual["treat"] == group],
            actual[actual["treat"] != group],
        )
        scores = candidates["propensity"].to_numpy()
        nearest = np.array(
            [np.abs(scores - score).argmin() for score in focal["propensity"]]
        )
        in_caliper = np.abs(scores[nearest] - focal["propensity"]) <= caliper
        outcome_diff = (
            units["re78"][candidates.index[nearest]].to_numpy()
            - units["re78"][focal.index]
        )
        assert np.array_equal(
            focal["matched_id"],
            np.where(in_caliper, candidates.index[nearest], np.nan),
            equal_nan=True,
        )
        assert np.allclose(
            focal["effect"],
            np.where(in_caliper, outcome_diff * (1 - 2 * group), np.nan),
            equal_nan=True,
        )


def test_controls_are_matched_by_propensity(run, table):
    check_matching(
        run(treatment.match_propensity), load_units(table), COVARIATES, [0], 0.01
    )


def test_both_groups_are_matched_by_propensity(run, table):
    check_matching(
        run(treatment.match_propensity_two_way),
        load_units(table),
        COMMON_CAUSES,
        [0, 1],
        np.inf,
    )


def test_two_regressions(run, table):
    controls, treated = (group for _, group in load_units(table).groupby("treat"))
    treated_effects = treated["re78"] - with_intercept(
        treated[COVARIATES]
    ) @ fit_least_squares(controls, COVARIATES)
    control_effects = (
        with_intercept(controls[COVARIATES]) @ fit_least_squares(treated, COVARIATES)
        - controls["re78"]
    )
    expected = [
        len(treated),
        len(controls),
        treated_effects.mean(),
        control_effects.mean(),
        np.r_[treated_effects, control_effects].mean(),
    ]
    assert run(treatment.effect_two_regressions).iloc[0].tolist() == pytest.approx(
        expected, rel=1e-8
    )


def test_adjusted_regression(run, table):
    actual = run(treatment.effect_adjusted_regression)
    assert actual["term"].tolist() == ["intercept", "treat", *COMMON_CAUSES]
    assert actual["coefficient"].tolist() == pytest.approx(
        fit_least_squares(load_units(table), ["treat", *COMMON_CAUSES]), rel=1e-8
    )


def test_all_six_estimators_recover_effect_on_exactly_matched_pairs(spark, tmp_path):
    rng = np.random.default_rng(0)
    lines = [",treat," + ",".join(COVARIATES) + ",re78"]
    for pair_id in range(40):
        covariates = [
            20 + pair_id,
            rng.integers(8, 16),
            *rng.integers(0, 2, 4),
            *rng.integers(0, 9000, 2),
        ]
        lines += [
            ",".join(
                map(str, [2 * pair_id + treat, treat, *covariates, 1000 + 500 * treat])
            )
            for treat in (0, 1)
        ]
    (tmp_path / "study.csv").write_text("\n".join(lines))
    report = treatment.run_study(spark, str(tmp_path / "study.csv")).toPandas()
    assert (
        report["n_base"].tolist()
        == report["n_used"].tolist()
        == [40, 40, 40, 80, 80, 80]
    )
    assert report["ate"].tolist() == pytest.approx([500] * 6)
