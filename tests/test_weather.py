"""Tests for the temperature model and the weather report built on it."""

import numpy as np
import pytest

from statloom.plans import weather
from statloom.sources.delimited import delimited_writer, read_delimited
from statloom.sources.outputs import current
from statloom.sources.tables import read_table
from tests.brute_force import r_squared
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    return (
        model_path,
        weather.weather_model_train(spark, data_dir, model_path).toArrow().to_pandas(),
    )


def test_model_generalises_to_25_percent_validation_split(trained, table):
    _, scored = trained
    validation = scored[scored["is_validation"]]
    assert len(scored) == len(
        table("tmax_readings").dropna(subset=weather.READING_COLUMNS[1:])
    )
    assert len(validation) / len(scored) == pytest.approx(
        0.25, abs=3 / len(scored) ** 0.5
    )
    assert r_squared(validation["tmax"], validation["prediction"]) > 0.7


def test_global_grid_is_complete_and_northern_winter_is_colder_than_tropics(
    spark, data_dir, trained, table
):
    grid = (
        weather.weather_grid_predict(spark, data_dir, trained[0]).toArrow().to_pandas()
    )
    assert (
        len(grid.drop_duplicates(["latitude", "longitude"])) == len(grid) == 360 * 720
    )
    raster = table("elevation_grid").set_index(["cell_lat", "cell_lon"])["elevation"]
    assert np.array_equal(
        grid["elevation"],
        raster.reindex(zip(grid["latitude"] // 1, grid["longitude"] // 1)),
    )
    north, tropics = (
        grid[grid["latitude"].between(*band)]["prediction"].mean()
        for band in ((50, 70), (-20, 20))
    )
    assert north < tropics - 15


def test_error_map_averages_saved_model_errors_by_location(spark, data_dir, trained):
    model_path, scored = trained
    in_2015 = scored[[day.year == 2015 for day in scored["obs_date"]]]
    expected = (
        np.floor(in_2015["prediction"] - in_2015["tmax"])
        .groupby([in_2015["latitude"], in_2015["longitude"]])
        .mean()
    )
    errors_df = weather.weather_error_map(spark, data_dir, model_path).select(
        "latitude", "longitude", "r_error"
    )
    assert_same_rows(errors_df, expected.reset_index().itertuples(index=False))


def test_report_runs_from_files_with_edge_case_rows(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, odd_dir, "tmax_readings").select(
        weather.READING_COLUMNS
    )
    in_dir, model_path, out_dir = (
        str(tmp_path / name) for name in ("in", "model", "out")
    )
    delimited_writer(readings_df, header=False).save(in_dir)
    summary_df = weather.run_report(
        spark,
        in_dir,
        f"{odd_dir}/elevation_grid.parquet",
        model_path,
        out_dir,
        line_breaks=True,
    )
    change_df = weather.period_change(readings_df.filter("station != ''"))
    test_df = weather.filter_complete_readings(readings_df).filter(
        "year(obs_date) = 2015"
    )
    locations_df = test_df.select("latitude", "longitude").distinct()
    expected = [
        ("stat", change_df.count()),
        ("global_pred", 259_200),
        ("test_pred", locations_df.count()),
    ]
    assert_same_rows(summary_df.select("output_name", "row_count"), expected)
    published_df = read_delimited(
        spark, current(spark, f"{out_dir}/stat"), change_df.schema, line_breaks=True
    )
    assert_same_rows(published_df, change_df.collect())


def test_model_trained_on_empty_input_predicts_null(spark, frame, data_dir, tmp_path):
    model = weather.train_model(
        weather.split_readings(frame([], weather.READING_SCHEMA)), str(tmp_path)
    )
    grid_df = weather.predict_globe(
        model, read_table(spark, data_dir, "elevation_grid"), per_degree=1
    )
    assert grid_df.selectExpr("count(*)", "count(prediction)").first() == (180 * 360, 0)


def test_period_change_uses_one_pruned_scan_and_one_shuffle(spark, data_dir, capsys):
    weather.period_change(read_table(spark, data_dir, "tmax_readings")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == plan.count(") Scan parquet") == 1
    assert "GreaterThanOrEqual(obs_date,1977-01-01)" in plan and "elevation" not in plan
