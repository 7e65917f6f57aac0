"""Daily maximum temperature jobs: long-term change analysis and a global prediction model."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, sqrt, when, zeroifnull

from statloom.functions.numeric import all_finite, band, finite_or_null, is_finite
from statloom.models.trees import fit_boosted_regressor
from statloom.operators.metrics import mean_squared_error, r_squared
from statloom.operators.splitting import random_split, with_content_key
from statloom.reporting import log_metrics
from statloom.scratch import materialize, scratch_path
from statloom.session import run_concurrently
from statloom.sources.delimited import read_delimited
from statloom.sources.outputs import (
    materialize_and_export,
    load_pipeline,
    publish_csv,
    publish_pipeline,
    publish_by_status,
)
from statloom.sources.tables import read_table

READING_SCHEMA = "station string, obs_date date, latitude double, longitude double, elevation double, tmax double"
READING_COLUMNS = ["station", "obs_date", "latitude", "longitude", "elevation", "tmax"]
SITE = ["station", "latitude", "longitude"]
EARLY_YEARS = (1977, 1996)
LATE_YEARS = (1997, 2017)
MAP_DAY, ERROR_YEAR = date(2020, 1, 20), 2015

# Legend bands for the change and error maps, as (lower bound in degrees, label).
BANDS = [
    (9, "+9° & above"),
    (7, "+7° - +8°"),
    (4, "+4° - +6°"),
    (2, "+2° - +3°"),
    (1, "+1°"),
    (0, "+0°"),
    (-1, "-1°"),
    (-3, "-2° to -3°"),
    (-6, "-4° to -6°"),
    (-8, "-7° to -8°"),
]
LOWEST_BAND = "<= -9°"

SEED = 70
VALIDATION_SHARE = 0.25
INPUTS = ["latitude", "longitude", "elevation", "day_of_year"]


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters for the temperature model."""

    trees: int = 20
    depth: int = 5
    step_size: float = 0.1


def in_year_range(start_year: int, end_year: int) -> Column:
    """Build an inclusive year filter that compares ``obs_date`` directly to allow predicate pushdown."""
    return col("obs_date").between(date(start_year, 1, 1), date(end_year, 12, 31))


def period_means(readings: DataFrame) -> DataFrame:
    """Compute each site's count and mean ``tmax`` for both periods in one pass over batch or streaming input."""
    valid_df = readings.filter(
        col("station").isNotNull()
        & in_year_range(EARLY_YEARS[0], LATE_YEARS[1])
        & all_finite("latitude", "longitude", "tmax")
    )
    early_tmax, late_tmax = (
        when(in_year_range(*years), col("tmax")) for years in (EARLY_YEARS, LATE_YEARS)
    )
    return valid_df.groupBy(SITE).agg(
        count(early_tmax).alias("n_early"),
        F.round(avg(early_tmax), 9).alias("mean_early"),
        count(late_tmax).alias("n_late"),
        F.round(avg(late_tmax), 9).alias("mean_late"),
        F.round(avg(late_tmax) - avg(early_tmax), 9).alias("tdiff"),
    )


def period_change(readings: DataFrame) -> DataFrame:
    """Return the change in mean ``tmax`` and its legend band for each site with readings in both periods."""
    changes = period_means(readings).filter(col("tdiff").isNotNull())
    return changes.select(
        *SITE, "tdiff", band("tdiff", BANDS, LOWEST_BAND).alias("category")
    )


def with_grid_elevation(points: DataFrame, elevation_grid: DataFrame) -> DataFrame:
    """Add ``grid_elevation`` from the one-degree cell containing each point, or null outside the raster."""
    cells = elevation_grid.select(
        "cell_lat", "cell_lon", col("elevation").alias("grid_elevation")
    )
    keyed_points = points.withColumns(
        {"cell_lat": floor("latitude"), "cell_lon": floor("longitude")}
    )
    return keyed_points.join(cells, ["cell_lat", "cell_lon"], "left").drop(
        "cell_lat", "cell_lon"
    )


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null date and finite coordinates, elevation and ``tmax``."""
    is_complete = col("obs_date").isNotNull() & all_finite(
        "latitude", "longitude", "elevation", "tmax"
    )
    return readings.filter(is_complete).select(READING_COLUMNS)


def split_readings(readings: DataFrame) -> DataFrame:
    """Return the complete readings with a content-based ``key`` and a random 25% flagged ``is_validation``."""
    keyed_df = with_content_key(filter_complete_readings(readings), "key")
    return materialize(
        random_split(keyed_df, "key", VALIDATION_SHARE, SEED, "is_validation")
    )


def train_model(
    split_df: DataFrame, model_path: str, boosting: BoostingParams = BoostingParams()
) -> PipelineModel:
    """Fit boosted trees on the training set, then save and reload the pipeline, including its feature stages."""
    spark = split_df.sparkSession
    date_transformer = SQLTransformer(
        statement="SELECT *, dayofyear(obs_date) AS day_of_year FROM __THIS__"
    )
    train_df = date_transformer.transform(split_df.filter("NOT is_validation"))
    params = {
        "maxIter": boosting.trees,
        "maxDepth": boosting.depth,
        "stepSize": boosting.step_size,
    }
    stages = fit_boosted_regressor(train_df, INPUTS, "tmax", seed=SEED, **params)
    publish_pipeline(spark, PipelineModel([date_transformer, *stages]), model_path)
    return load_pipeline(spark, model_path)


def report_validation(model: PipelineModel, split_df: DataFrame) -> None:
    """Log the model's RMSE and R2 on the validation set."""
    scored_df = model.transform(split_df.filter("is_validation"))
    rmse, r2 = scored_df.agg(
        sqrt(mean_squared_error("tmax", "prediction")), r_squared("tmax", "prediction")
    ).first()
    log_metrics("temperature model on validation rows", rmse=rmse, r2=r2)


def predict_globe(
    model: PipelineModel,
    elevation_grid: DataFrame,
    prediction_date: date = MAP_DAY,
    per_degree: int = 2,
) -> DataFrame:
    """Predict ``tmax`` for one date on a regular global grid."""
    width = 360 * per_degree
    points = elevation_grid.sparkSession.range(180 * per_degree * width).selectExpr(
        f"id div {width} / {per_degree} - 90 AS latitude",
        f"id % {width} / {per_degree} - 180 AS longitude",
    )
    features_df = with_grid_elevation(points, elevation_grid).withColumns(
        {"elevation": zeroifnull("grid_elevation"), "obs_date": lit(prediction_date)}
    )
    return model.transform(features_df).select(
        "latitude", "longitude", "elevation", "prediction"
    )


def error_map(
    model: PipelineModel, readings: DataFrame, year: int = ERROR_YEAR
) -> DataFrame:
    """Return the mean error and its legend band per location for one year, flooring each error to whole degrees."""
    return (
        model.transform(
            filter_complete_readings(readings).filter(in_year_range(year, year))
        )
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("n_readings"),
            avg("tmax").alias("mean_tmax"),
            avg("prediction").alias("mean_prediction"),
            avg(floor(col("prediction") - col("tmax"))).alias("r_error"),
        )
        .withColumn("category", band("r_error", BANDS, LOWEST_BAND))
    )


def load_readings(
    spark: SparkSession, readings_path: str, output: str, line_breaks: bool = False
) -> DataFrame:
    """Load headerless CSV readings into a table, quarantining invalid records.

    The stored table retains the raw text of lines that do not match the schema. Set
    ``line_breaks`` to allow multiline quoted values.
    """
    status = (
        when(~is_finite("tmax"), "no_tmax")
        .when(col("station").isNull() | col("obs_date").isNull(), "no_key")
        .when(~all_finite("latitude", "longitude", "elevation"), "no_position")
        .otherwise("ok")
    )
    schema = f"{READING_SCHEMA}, unparsed string"
    raw_df = read_delimited(
        spark,
        readings_path,
        schema,
        header=False,
        line_breaks=line_breaks,
        unparsed_column="unparsed",
    )
    return publish_by_status(raw_df.withColumn("status", status), output).drop(
        "unparsed"
    )


def run_report(
    spark: SparkSession,
    readings_path: str,
    elevation_path: str,
    model_path: str,
    output: str,
    boosting: BoostingParams = BoostingParams(),
    line_breaks: bool = False,
) -> DataFrame:
    """Train and save a model from headerless CSV readings, and export the data for three maps as CSV.

    Writes ``stat`` (period change), ``global_pred`` (global predictions) and ``test_pred`` (model error)
    under ``output``. Returns the row count and mean value of each, computed from the written files.
    """
    readings = materialize(
        read_delimited(
            spark, readings_path, READING_SCHEMA, header=False, line_breaks=line_breaks
        )
    )

    def export(name: str, df: DataFrame, value_column: str) -> DataFrame:
        return publish_csv(df, f"{output}/{name}").agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            avg(value_column).alias("mean_value"),
        )

    def fit_and_validate() -> PipelineModel:
        split_df = split_readings(readings)
        model = train_model(split_df, model_path, boosting)
        report_validation(model, split_df)
        return model

    change_stats, model = run_concurrently(
        spark,
        [lambda: export("stat", period_change(readings), "tdiff"), fit_and_validate],
    )
    grid_df = predict_globe(model, spark.read.parquet(elevation_path))
    errors_df = error_map(model, readings)
    map_stats = run_concurrently(
        spark,
        [
            lambda: export("global_pred", grid_df, "prediction"),
            lambda: export("test_pred", errors_df, "r_error"),
        ],
    )
    return reduce(DataFrame.unionByName, map_stats, change_stats)


def weather_period_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each site's mean daily maximum in 1997-2017 with 1977-1996, and export the result as CSV."""
    return materialize_and_export(
        period_change(read_table(spark, data_dir, "tmax_readings")), output
    )


def weather_model_train(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train, validate and save the temperature model, and score every complete reading with it."""
    split_df = split_readings(read_table(spark, data_dir, "tmax_readings"))
    model = train_model(split_df, model_path or scratch_path(spark, "model"), boosting)
    report_validation(model, split_df)
    return model.transform(split_df).select(
        *READING_COLUMNS, "is_validation", "prediction"
    )


def weather_grid_predict(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export half-degree grid predictions for 20 January 2020 as CSV. Trains a model if none is provided."""
    model = _load_or_train_model(spark, data_dir, model_path)
    return materialize_and_export(
        predict_globe(model, read_table(spark, data_dir, "elevation_grid")), output
    )


def weather_error_map(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the binned prediction error per location for 2015 as CSV. Trains a model if none is provided."""
    model = _load_or_train_model(spark, data_dir, model_path)
    return materialize_and_export(
        error_map(model, read_table(spark, data_dir, "tmax_readings")), output
    )


def station_elevation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's maximum reported elevation and its raster elevation, to help detect bad coordinates."""
    sites = (
        read_table(spark, data_dir, "tmax_readings")
        .filter(col("station").isNotNull() & all_finite("latitude", "longitude"))
        .groupBy(SITE)
        .agg(
            count("*").alias("n_readings"),
            F.max(finite_or_null("elevation")).alias("reported_elevation"),
        )
    )
    return with_grid_elevation(sites, read_table(spark, data_dir, "elevation_grid"))


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> PipelineModel:
    if model_path:
        return load_pipeline(spark, model_path)
    return train_model(
        split_readings(read_table(spark, data_dir, "tmax_readings")),
        scratch_path(spark, "model"),
    )
