"""Property tax report analysis: data profiling, construction years, and their correlation with price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from statloom.operators.binning import hexbin, compute_histograms
from statloom.operators.correlation import compute_correlations
from statloom.operators.profile import (
    approximate_profile,
    column_profile,
    describe,
    top_values,
    value_counts,
)
from statloom.operators.quantiles import QUARTILES, quantiles
from statloom.operators.ranking import top_k
from statloom.operators.resampling import bootstrap_medians
from statloom.scratch import materialize
from statloom.sources.delimited import read_delimited
from statloom.sources.outputs import publish_table
from statloom.sources.tables import read_table

REPORT_SCHEMA = """
    folio bigint, legal_type string, zone_category string, street_name string,
    property_postal_code string, legal_description string,
    current_land_value bigint, current_improvement_value bigint,
    previous_land_value bigint, previous_improvement_value bigint, year_built int
"""
MEASURES = [
    "current_land_value",
    "current_improvement_value",
    "previous_land_value",
    "previous_improvement_value",
    "year_built",
]
PRICES = ["current_price", "previous_price"]
MILLION = 1_000_000
DISTRICT = "V6A"
FIRST_YEAR = 1900
CHARTED_YEARS = (1990, 2018)
BUSY_YEAR = 2000
BINS = 20
TOP_VALUES = 10


def with_prices(properties: DataFrame) -> DataFrame:
    """Add the current and previous year's prices in dollars (land value plus improvement value)."""
    return properties.withColumns(
        {
            f"{period}_price": col(f"{period}_land_value")
            + col(f"{period}_improvement_value")
            for period in ("current", "previous")
        }
    )


def filter_district_houses(
    properties: DataFrame, postal_prefix: str = DISTRICT
) -> DataFrame:
    """Filter to LAND properties in one postal district that have a current price and were built in 1900 or later."""
    return properties.filter(
        col("property_postal_code").startswith(postal_prefix)
        & (col("legal_type") == "LAND")
        & (col("year_built") >= FIRST_YEAR)
        & col("current_price").isNotNull()
    )


def yearly_quartiles(houses: DataFrame) -> DataFrame:
    """Compute price quartiles per construction year.

    Prices stay in dollars so that the quartiles are exact and ties are not broken by floating-point error.
    """
    return quantiles(houses, ["year_built"], "current_price", QUARTILES)


def load_report(
    spark: SparkSession, report_path: str, output: str, line_breaks: bool = True
) -> DataFrame:
    """Load the report from CSV files with a header, add the price columns and write it as a table.

    Legal descriptions can span multiple lines. If none do, disable ``line_breaks`` to split files across tasks.
    """
    properties = with_prices(
        read_delimited(spark, report_path, REPORT_SCHEMA, line_breaks=line_breaks)
    )
    return publish_table(
        properties.withColumn("house_price", col("current_price") / MILLION), output
    )


def property_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for both prices and every numeric measure."""
    return describe(_read_priced_properties(spark, data_dir), PRICES + MEASURES)


def property_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and mode of every column."""
    return column_profile(read_table(spark, data_dir, "property_tax"))


def property_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of every column, with their counts and percentages."""
    return top_values(read_table(spark, data_dir, "property_tax"), TOP_VALUES)


def property_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the table in a single pass, using approximate distinct counts and quartiles."""
    return approximate_profile(read_table(spark, data_dir, "property_tax"), MEASURES)


def property_built_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties per construction year, flagging years in the chart range and counts above 2,000."""
    return value_counts(
        _read_priced_properties(spark, data_dir), "year_built", "n_properties"
    ).withColumns(
        {
            "in_chart": col("year_built").between(*CHARTED_YEARS),
            "is_busy": col("n_properties") > BUSY_YEAR,
        }
    )


def property_top_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 years from 1900 to 2018 by properties built, breaking ties by earliest year."""
    yearly_counts = property_built_per_year(spark, data_dir).filter(
        col("year_built").between(FIRST_YEAR, CHARTED_YEARS[1])
    )
    return top_k(
        yearly_counts.select("year_built", "n_properties"),
        [desc("n_properties"), "year_built"],
        20,
    )


def property_year_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the number of properties built per year from 1990 to 2018."""
    yearly_counts = materialize(
        property_built_per_year(spark, data_dir).filter("in_chart")
    )
    return (
        compute_histograms(yearly_counts, ["n_properties"], BINS)
        .drop("column_name")
        .withColumnRenamed("n_values", "n_years")
    )


def property_price_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the district's houses in hexagonal bins of construction year and price in millions."""
    return hexbin(
        filter_district_houses(_read_priced_properties(spark, data_dir)),
        "year_built",
        "current_price",
    ).select(
        "hex_col",
        "hex_row",
        col("centre_x").alias("centre_year"),
        (col("centre_y") / MILLION).alias("centre_price"),
        col("n").alias("n_houses"),
    )


def property_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the district's house prices, in millions, per construction year."""
    return yearly_quartiles(
        filter_district_houses(_read_priced_properties(spark, data_dir))
    ).select(
        "year_built",
        col("n").alias("n_houses"),
        *[(col(name) / MILLION).alias(name) for name in QUARTILES],
    )


def property_year_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate construction year with each yearly price quartile to check whether newer houses cost more."""
    price_quartiles = materialize(
        yearly_quartiles(
            filter_district_houses(_read_priced_properties(spark, data_dir))
        )
    )
    return compute_correlations(
        price_quartiles, [("year_built", name) for name in QUARTILES]
    ).selectExpr(
        "int(substr(y_name, 2)) AS quartile", "n AS n_years", "pearson", "spearman"
    )


def property_row_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-level correlations between construction year, prices and assessed values for all properties."""
    column_pairs = [
        ("year_built", "current_price"),
        ("previous_price", "current_price"),
        ("current_land_value", "current_improvement_value"),
    ]
    return compute_correlations(_read_priced_properties(spark, data_dir), column_pairs)


def strata_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the current and previous year's strata property prices, in millions."""
    edges_in_millions = {edge: col(edge) / MILLION for edge in ("bin_low", "bin_high")}
    return compute_histograms(
        _read_strata_properties(spark, data_dir), PRICES, BINS
    ).withColumns(edges_in_millions)


def strata_median_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both years' median strata prices in millions, with 95% pivotal bootstrap confidence intervals."""
    median, low, high = (
        col(name) / MILLION for name in ("median", "boot_low", "boot_high")
    )
    return bootstrap_medians(_read_strata_properties(spark, data_dir), PRICES).select(
        "measure",
        col("n").alias("n_prices"),
        median.alias("median_price"),
        low.alias("boot_low"),
        high.alias("boot_high"),
        F.round(2 * median - high, 4).alias("ci_low"),
        F.round(2 * median - low, 4).alias("ci_high"),
    )


def _read_priced_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_prices(read_table(spark, data_dir, "property_tax"))


def _read_strata_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_priced_properties(spark, data_dir).filter(
        col("legal_type") == "STRATA"
    )
