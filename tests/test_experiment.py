"""Compare the search experiment's hypothesis tests with in-memory reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from statloom.plans import experiment


def load_valid_records(run):
    return run(experiment.search_log_load).query("status == 'ok'")


def chi_square(x, y):
    observed = pd.crosstab(x, y).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    return observed.sum(), statistic, math.erfc(math.sqrt(statistic / 2))


def test_independence_of_role_and_interface(run):
    actual = run(experiment.ab_chi_square).iloc[0]
    expected = chi_square(
        load_valid_records(run)["is_instructor"], load_valid_records(run)["search_ui"]
    )
    assert (actual["n"], actual["chi_square"], actual["p_value"]) == pytest.approx(
        expected
    )
    assert (actual["dof"], actual["is_dependent"]) == (1, expected[2] < 0.05)


def test_per_course_chi_square_with_bonferroni_correction(run):
    actual = run(experiment.ab_multiple_testing).set_index("course")
    for course, records in load_valid_records(run).groupby("course"):
        expected = chi_square(records["search_count"] > 0, records["search_ui"])
        assert tuple(
            actual.loc[course, ["n", "chi_square", "p_value"]]
        ) == pytest.approx(expected)
    assert (actual["bonferroni"] == (actual["p_value"] <= 0.05 / len(actual))).all()


def test_permutation_test_matches_in_memory_reference(run):
    actual = run(experiment.ab_permutation_test).set_index("segment")
    rng = np.random.default_rng(0)
    for segment, records in {
        "all": load_valid_records(run),
        "instructors": load_valid_records(run).query("is_instructor == True"),
    }.items():
        counts, in_group_a = (
            records["search_count"].to_numpy(),
            (records["search_ui"] == "A").to_numpy(),
        )
        permutations = (rng.permutation(counts) if i else counts for i in range(10_001))
        observed, *null_diffs = [
            abs(values[in_group_a].mean() - values[~in_group_a].mean())
            for values in permutations
        ]
        assert actual.loc[segment, "difference"] == pytest.approx(observed)
        assert actual.loc[segment, "p_value"] == pytest.approx(
            np.mean(np.array(null_diffs) >= observed - 1e-12), abs=0.025
        )
