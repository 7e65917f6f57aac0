"""Test operators built on a distributed sort, using groups that span many range partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from statloom.operators.contingency import correct_for_multiple_tests
from statloom.operators.correlation import compute_correlations
from statloom.operators.metrics import roc_auc
from statloom.operators.quantiles import QUARTILES, quantiles, winsorization_cutoff
from statloom.operators.ranking import average_ranks, head, add_row_numbers
from statloom.operators.splitting import stratified_folds
from tests import brute_force
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def sample():
    """Return skewed data in which most rows belong to one group and about a third share one value."""
    rng, n = np.random.default_rng(0), 900
    values = np.where(rng.random(n) < 1 / 3, 0.5, rng.normal(size=n).round(2))
    groups = rng.choice(list("abc"), n, p=[0.1, 0.8, 0.1])
    return pd.DataFrame(
        {"id": rng.permutation(n), "g": groups, "x": values, "y": rng.integers(0, 2, n)}
    )


@pytest.fixture
def rows(frame, sample):
    return frame(sample.itertuples(index=False), "id long, g string, x double, y long")


def test_rows_are_numbered_without_gaps(rows, sample):
    numbered_df, count = add_row_numbers(rows, [desc("x"), "id"], "place", start=1)
    expected = sample.sort_values(["x", "id"], ascending=[False, True])["id"].tolist()
    assert count == len(sample)
    assert_same_rows(numbered_df.select("place", "id"), enumerate(expected, start=1))


def test_head_supports_positive_and_negative_limits(rows):
    assert_same_rows(head(rows, ["id"], 2).select("id", "row_no"), [(0, 0), (1, 1)])
    assert head(rows.filter("id < 5"), ["id"], -5).isEmpty()


def test_quantiles_and_ranks_match_pandas(rows, sample):
    groups = sample.groupby("g")["x"]
    assert_same_rows(
        quantiles(rows, ["g"], "x", QUARTILES),
        [(g, len(x), *x.quantile([0.25, 0.5, 0.75])) for g, x in groups],
    )
    ranks_df = average_ranks(rows, ["g"], "x").select("g", "x", "rank")
    assert_same_rows(ranks_df, set(zip(sample["g"], sample["x"], groups.rank())))


def test_winsorization_cutoff_is_an_observed_value(rows, sample):
    assert winsorization_cutoff(rows, "x", 35) == sorted(sample["x"])[900 - 315 - 1]
    assert winsorization_cutoff(rows.limit(0), "x", 35) is None


def test_auc_matches_pairwise_reference(rows, sample):
    expected = [
        (g, float(brute_force.auc(group["y"], group["x"])))
        for g, group in sample.groupby("g")
    ]
    assert_same_rows(roc_auc(rows, ["g"], "x", "y").select("g", "auc"), expected)


def test_correlations_with_tied_constant_and_null_values(frame):
    df = frame(
        [(10, 1, 7, None), (20, 2, 7, None), (20, 3, 7, None), (30, 4, 7, None)],
        "a int, b int, c int, d int",
    )
    assert_same_rows(
        compute_correlations(df, [("a", "b"), ("b", "c"), ("a", "d")]),
        [
            ("a", "b", 4, 0.948683, 0.95),
            ("b", "c", 4, None, 0.5),
            ("a", "d", 0, None, None),
        ],
    )


def test_stratified_folds_are_balanced_per_label(rows):
    sizes = (
        stratified_folds(rows, "id", "y", 3, seed=1)
        .groupBy("y", "fold")
        .count()
        .toPandas()
        .groupby("y")["count"]
    )
    assert (sizes.size() == 3).all() and (sizes.max() - sizes.min() <= 1).all()


def test_benjamini_hochberg_flags_all_p_values_up_to_last_passing_rank(frame):
    p_values_df = frame(zip([0.009, 0.03, 0.03, 0.039, 0.6, None]), "p_value double")
    assert_same_rows(
        correct_for_multiple_tests(p_values_df, 0.05),
        [
            (0.009, True, True),
            (0.03, False, True),
            (0.03, False, True),
            (0.039, False, True),
            (0.6, False, False),
        ],
    )
