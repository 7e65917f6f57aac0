"""Test the count-based permutation test and bootstrap against row-level resampling."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from statloom.operators import resampling


def compute_exact_p_value(sample_a, sample_b):
    pooled, n_a = sample_a + sample_b, len(sample_a)
    statistics = [
        abs(sum(arm) * len(pooled) - sum(pooled) * n_a)
        for arm in combinations(pooled, n_a)
    ]
    return np.mean([statistic >= statistics[0] for statistic in statistics])


def test_permutation_test_matches_full_enumeration(frame, monkeypatch):
    monkeypatch.setattr(resampling, "VALUES_PER_BLOCK", 3)
    samples = {
        "ties": ([0, 0, 1, 1, 2, 7], [0, 1, 3, 3, 5, 8, 9, 9]),
        "huge": ([2**63 - 1, 2**63 - 2, 2**63 - 2], [2**63 - 3, 2**63 - 2, 2**63 - 4]),
        "equal": ([1, 2], [2, 1]),
        "one_arm": ([4], []),
        "empty": ([], []),
    }
    input_rows = [
        (name, arm == 0, x)
        for name, arms in samples.items()
        for arm in (0, 1)
        for x in arms[arm]
    ]
    segments = {name: col("name") == name for name in samples}

    def compute_p_values(rows):
        result = resampling.permutation_test(
            frame(rows, "name string, a boolean, x long"), "x", col("a"), segments
        )
        return dict(result.select("segment", "p_value").collect())

    actual = compute_p_values(input_rows)
    expected = {
        name: compute_exact_p_value(*arms) if all(arms) else None
        for name, arms in samples.items()
    }
    assert actual == pytest.approx(expected, abs=0.015)
    assert compute_p_values(input_rows[::-1]) == actual


@pytest.mark.parametrize(
    "good, bad, draws", [(3 * 10**12, 10**12, 2 * 10**12), (5, 7, 6)]
)
def test_hypergeometric_samples_above_numpy_limit_have_expected_moments(
    monkeypatch, good, bad, draws
):
    monkeypatch.setattr(resampling, "NUMPY_URN_LIMIT", 0)
    samples = resampling.hypergeometric(
        np.random.default_rng(0), good, bad, np.full(40_000, draws)
    )
    p, n = good / (good + bad), good + bad
    expected_std = (draws * p * (1 - p) * (n - draws) / (n - 1)) ** 0.5
    assert samples.mean() == pytest.approx(draws * p, abs=expected_std / 50)
    assert samples.std() == pytest.approx(expected_std, rel=0.02)


def test_bootstrap_matches_row_level_resampling(frame, many_tasks):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 10**6, 3000).astype(float)
    values[:400] = np.nan
    rows = [(None, None, None) if np.isnan(x) else (x, 2 * x, None) for x in values]
    result = resampling.bootstrap_medians(
        frame(rows, "x double, twice double, nothing double"), ["x", "twice", "nothing"]
    )
    actual = {row["measure"]: row[1:] for row in result.collect()}

    bounds = np.quantile(
        np.nanmedian(rng.choice(values, (4000, len(values))), axis=1),
        [0.01, 0.045, 0.955, 0.99],
    )
    n, median, low, high = actual["x"]
    assert (n, median) == (2600, np.nanmedian(values))
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert actual["twice"] == (n, 2 * median, 2 * low, 2 * high)
    assert actual["nothing"] == (0, None, None, None)
