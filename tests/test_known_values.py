"""Test results against values computed by hand or with pandas, independently of the library's SQL."""

import math
from collections import Counter

import numpy as np
import pandas as pd

from statloom.operators.binning import hexbin
from statloom.operators.metrics import detection_metrics
from statloom.operators.selection import mutual_information, variance_scores
from statloom.plans import listings, properties, treatment
from tests import brute_force
from tests.comparing import assert_same_rows


def test_hexbin_assigns_points_to_nearest_centre(frame):
    points = np.r_[np.random.default_rng(0).random((500, 2)), [[0, 0], [1, 1]]] * [
        20,
        11,
    ]
    centres = np.array(
        [(col, row) for col in range(41) for row in range(23) if col % 2 == row % 2]
    )
    nearest = centres[(((points[:, None] - centres / 2) ** 2) @ [1, 3]).argmin(axis=1)]
    expected = [
        (col, row, col / 2, row / 2, n)
        for (col, row), n in Counter(map(tuple, nearest.tolist())).items()
    ]
    assert_same_rows(
        hexbin(frame(points.tolist(), "x double, y double"), "x", "y"), expected
    )


def test_property_summaries_match_pandas(run, table):
    actual = run(properties.property_describe)
    expected = table("property_tax")[properties.MEASURES].describe()
    assert np.allclose(
        actual.set_index("column_name").loc[properties.MEASURES], expected.T
    )


def test_property_profile_and_top_values_match_pandas(run, table):
    profile = run(properties.property_column_profile).set_index("column_name")
    top_values = run(properties.property_top_values)
    for name, values in table("property_tax").convert_dtypes().items():
        most_common = sorted(
            Counter(values.dropna()).items(), key=lambda item: (-item[1], item[0])
        )[:10]
        actual = top_values[top_values["column_name"] == name].sort_values("place")
        assert list(zip(actual["top_value"], actual["top_count"])) == [
            (str(value), n) for value, n in most_common
        ]
        assert np.allclose(actual["share_pct"], 100 * actual["top_count"] / len(values))
        expected = [
            values.isna().sum(),
            values.nunique(),
            str(most_common[0][0]),
            most_common[0][1],
        ]
        assert (
            profile.loc[
                name, ["n_null", "n_distinct", "top_value", "top_count"]
            ].tolist()
            == expected
        )


def test_feature_scores_for_informative_and_uninformative_features(frame):
    columns = {"telling": [1, 3, 5, 7], "useless": [1, 2, 1, 2]}
    rows = [
        (name, value, label)
        for name, values in columns.items()
        for value, label in zip(values, [0, 0, 1, 1])
    ]
    df = frame(rows, "feature string, value int, label int")
    assert_same_rows(
        mutual_information(df, ["feature"], "label"),
        [("telling", math.log(2)), ("useless", 0.0)],
    )
    # The sum of squares is 16 between classes and 4 within; observed class sums are 4 and 12 versus an expected 8.
    assert_same_rows(
        variance_scores(df, ["feature"], "label"),
        [("telling", 8.0, 4.0), ("useless", 0.0, 0.0)],
    )


def test_covariate_balance_weights_units_by_match_count(frame):
    units_df = frame(
        [(1, 1, 2), (2, 1, 6), (3, 0, 1), (4, 0, 5)],
        "unit_id int, treat int, level int",
    )
    units_df = units_df.withColumns(
        dict.fromkeys(treatment.COVARIATES, units_df["level"])
    )
    balance_df = treatment.covariate_balance(
        units_df, frame([(3, 1), (4, 1)], "control_id int, treated_id int")
    )
    assert_same_rows(
        balance_df, [(name, 1 / 8**0.5, -1 / 8**0.5) for name in treatment.COVARIATES]
    )


def test_propensity_scores_match_reference_logistic_fit(run, table):
    units = table("job_training").set_index("unit_id").sort_index()
    actual = run(treatment.propensity_scores).set_index("unit_id").sort_index()
    covariates = units.loc[actual.index, treatment.COVARIATES]
    coefficients = brute_force.fit_logistic_reference(
        covariates, units.loc[actual.index, "treat"]
    )
    assert np.allclose(
        actual["propensity"],
        brute_force.sigmoid(brute_force.with_intercept(covariates) @ coefficients),
        atol=1e-5,
    )


def test_match_errors_and_threshold_sweep(spark, frame, tmp_path):
    rows = [
        ("a1", "a", "red desk lamp", ["b1"]),
        ("b1", "b", "desk lamp", None),
        ("b2", "b", "red desk lamp", []),
        ("a3", "a", "kettle", None),
        ("b3", "b", "water boiler", ["a3", "gone"]),
    ]
    listings_df = frame(
        rows, "listing_id string, shop string, title string, same_as array<string>"
    )
    listings_df.selectExpr("*", "string(NULL) AS manufacturer").write.parquet(
        f"{tmp_path}/listings.parquet"
    )
    expected = [
        ("a1", "b1", 2 / 3, "correct"),
        ("a1", "b2", 1.0, "wrong"),
        ("a3", "b3", 0.0, "missed"),
    ]
    assert_same_rows(listings.listing_match_errors(spark, str(tmp_path)), expected)
    sweep_df = listings.listing_threshold_sweep(spark, str(tmp_path)).filter(
        "threshold IN (0.6, 0.7)"
    )
    assert_same_rows(
        sweep_df.select(sweep_df.columns[:6]),
        [(0.6, 2, 2, 1, 0.5, 0.5), (0.7, 1, 2, 0, 0.0, 0.0)],
    )


def test_detection_metrics_for_identical_overlapping_and_adjacent_boxes(spark):
    box_sql = "named_struct('x', {}, 'y', 0, 'width', 2, 'height', 3)"
    boxes_df = spark.range(3).selectExpr(
        f"{box_sql.format(0)} AS true_box", f"{box_sql.format('id')} AS found_box"
    )
    assert_same_rows(
        detection_metrics(boxes_df, "true_box", "found_box"), [(3, 1, (1 + 1 / 3) / 3)]
    )
