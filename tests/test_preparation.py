"""Test scaling, rare-row filtering, binning, profiling and content keys."""

import math

import pytest

from statloom.operators.binning import compute_histograms
from statloom.operators.profile import approximate_profile, null_columns
from statloom.operators.rarity import filter_rare_rows
from statloom.operators.scaling import fit_min_max, fit_z_score
from statloom.operators.splitting import with_content_key
from tests.comparing import assert_same_rows


def test_z_scores_use_sample_stddev_and_are_zero_for_constants(frame):
    df = frame([(x, 0.1) for x in (4, 5, 5, 1, 4)], "x int, constant double")
    scaled = [
        row[0]
        for row in df.select(
            fit_z_score(df.repartition(2), df.columns).array()
        ).collect()
    ]
    assert [x for x, _ in scaled] == pytest.approx(
        [0.1217, 0.7303, 0.7303, -1.7040, 0.1217], abs=1e-4
    )
    assert {constant for _, constant in scaled} == {0}


def test_min_max_scaling_does_not_clip_new_rows(frame):
    scaler = fit_min_max(
        frame([(2.0, 1), (4.0, 1), (math.nan, 1)], "x double, y int"), ["x", "y"]
    )
    assert frame([(8.0, 5)], "x double, y int").select(scaler.array()).first()[0] == [
        3,
        0,
    ]


def test_no_group_is_rare_when_group_sizes_are_equal(frame):
    assert filter_rare_rows(frame(zip("aabb"), "kind string"), ["kind"], 0.0).isEmpty()


def test_histograms_of_integer_constant_and_null_columns(frame):
    df = frame(
        [(x, 3.0, None) for x in (0, 1, 2, 2)], "x int, constant double, nothing double"
    )
    assert_same_rows(
        compute_histograms(df, df.columns, 2),
        [
            ("x", 0, 0.0, 1.0, 1),
            ("x", 1, 1.0, 2.0, 3),
            ("constant", 0, 2.5, 3.0, 0),
            ("constant", 1, 3.0, 3.5, 4),
        ],
    )
    assert null_columns(df) == ["nothing"]


def test_approximate_profile_is_within_tolerance(spark):
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 3) AS text", "bigint(NULL) AS nothing"
    )
    numeric_stats, text_stats, null_stats = approximate_profile(
        df, ["id", "nothing"]
    ).collect()
    assert numeric_stats["approx_distinct"] == pytest.approx(100_000, rel=0.05)
    assert numeric_stats[3:] == pytest.approx(
        (0, 25_000, 50_000, 75_000, 99_999), abs=500
    )
    assert text_stats[1:] == (100_000, 3, *[None] * 5) and null_stats[1:] == (
        0,
        0,
        *[None] * 5,
    )


def test_content_keys_preserve_and_uniquely_identify_duplicates(frame):
    rows = [("hot", 1)] * 25 + [("cold", None), (None, 2)]
    keyed_rows = with_content_key(
        frame(rows, "name string, x int"), "key", copies_per_run=10
    ).collect()
    assert_same_rows([row[:2] for row in keyed_rows], rows)
    assert len({row["key"] for row in keyed_rows}) == len(rows)
    assert_same_rows(
        with_content_key(frame(rows[::-1], "name string, x int"), "key"), keyed_rows
    )
