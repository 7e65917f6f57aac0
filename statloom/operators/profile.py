"""Data profiling: counts, missing values, frequent values and summary statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from statloom.functions.columns import quoted
from statloom.functions.distributions import chi_square_tail
from statloom.operators.quantiles import QUARTILES, quantiles
from statloom.operators.ranking import top_k_per_group
from statloom.sources.tables import small_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quartiles have a rank error of at most 1/2000 of the row count.
QUARTILE_ACCURACY = 2000


def value_counts(df: DataFrame, column: str, output_col: str = "n") -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(output_col))
    )


def null_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that contain nulls."""
    null_flags = df.selectExpr(
        *[f"bool_or({quoted(name)} IS NULL)" for name in df.columns]
    ).first()
    return [name for name, has_null in zip(df.columns, null_flags) if has_null]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric ``columns``."""
    summaries = _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "n": "count({0})",
            "mean_value": "avg(double({0}))",
            "std_value": "stddev_samp({0})",
            "min_value": "double(min({0}))",
            "max_value": "double(max({0}))",
        },
    )
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    quartiles = quantiles(unpivoted, ["column_name"], "value", QUARTILES).drop("n")
    return summaries.join(quartiles, "column_name", "left").select(
        "column_name",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and mode, breaking ties by the smallest value."""
    counts, value_str = _count_values_per_column(df)
    mode_candidate = struct(-col("n"), "whole", "real", value_str.alias("shown"), "n")
    summaries = counts.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(value_str.isNull(), col("n"))).alias("n_null"),
        count(value_str).alias("n_distinct"),
        F.min(when(value_str.isNotNull(), mode_candidate)).alias("top"),
    )
    column_names = small_table(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    return (
        column_names.join(summaries, "position", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .select(
            "column_name",
            "n_rows",
            "n_null",
            expr("(20000 * n_null + n_rows) div nullif(2 * n_rows, 0) / 100").alias(
                "missing_pct"
            ),
            (col("n_null") > 0).alias("has_null"),
            "n_distinct",
            col("top.shown").alias("top_value"),
            zeroifnull("top.n").alias("top_count"),
        )
    )


def top_values(df: DataFrame, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values and their percentage of all rows.

    Ties are broken by the smallest value.
    """
    counts, value_str = _count_values_per_column(df)
    top_df = top_k_per_group(
        counts.filter(value_str.isNotNull()),
        ["position"],
        [desc("n"), "whole", "real", "text"],
        k,
    )
    return top_df.select(
        lit(df.columns)[col("position")].alias("column_name"),
        "place",
        value_str.alias("top_value"),
        col("n").alias("top_count"),
        (100 * col("n") / max(df.count(), 1)).alias("share_pct"),
    )


def approximate_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for ``measures`` in one pass, without shuffling rows."""

    def build_aggregates(name: str) -> dict[str, str]:
        hash_sql = "if({0} IS NULL, NULL, xxhash64({0}))"
        measure_aggregates = {
            "min_value": "min({0})",
            "max_value": "max({0})",
            "quartiles": f"percentile_approx(double({{0}}), array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY})",
        }
        return {
            "n": "count({0})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS}))",
            **(
                measure_aggregates
                if name in measures
                else dict.fromkeys(measure_aggregates, "NULL")
            ),
        }

    quartiles = col("quartiles").cast("array<double>")
    return _aggregate_per_column(df, df.columns, build_aggregates).select(
        "column_name",
        "n",
        least("approx_distinct", "n").alias("approx_distinct"),
        "min_value",
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        "max_value",
    )


def jarque_bera_test(counts: DataFrame, value: str, weight: str) -> DataFrame:
    """Run the Jarque-Bera normality test, based on skewness and kurtosis, on a frequency table.

    Returns one row: ``n, mean, skewness, excess_kurtosis, jarque_bera, p_value``.
    """
    n = F.sum(weight)
    mean = lit(
        counts.agg(F.sum(col(value).cast("double") * col(weight)) / n).first()[0]
    ).cast("double")
    m2, m3, m4 = (
        F.sum(F.pow(col(value) - mean, power) * col(weight)) / n for power in (2, 3, 4)
    )
    moments = counts.agg(
        zeroifnull(n).alias("n"),
        mean.alias("mean"),
        try_divide(m3, F.pow(m2, 1.5)).alias("skewness"),
        (try_divide(m4, m2 * m2) - 3).alias("excess_kurtosis"),
    )
    result = moments.selectExpr(
        "*", "n * (pow(skewness, 2) / 6 + pow(excess_kurtosis, 2) / 24) AS jarque_bera"
    )
    return result.withColumn("p_value", chi_square_tail(col("jarque_bera"), 2))


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggregates: Callable[[str], dict]
) -> DataFrame:
    """Return one row per column from a single aggregation, substituting the column for ``{0}`` in each SQL template."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *[
                expr(sql.format(quoted(name))).alias(alias)
                for alias, sql in build_aggregates(name).items()
            ],
        )
        for name in columns
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _typed_cell_sql(numbered_field) -> str:
    """Build SQL that wraps a value in a struct type common to all columns, preserving its type's sort order."""
    position, field = numbered_field
    exprs = {"whole": "bigint(NULL)", "real": "double(NULL)", "text": "string(NULL)"}
    if isinstance(field.dataType, IntegralType):
        exprs["whole"] = f"bigint({quoted(field.name)})"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        exprs["real"] = f"double({quoted(field.name)})"
    else:
        exprs["text"] = f"string({quoted(field.name)})"
    return f"struct({position} AS position, {', '.join(f'{sql} AS {alias}' for alias, sql in exprs.items())})"


def _count_values_per_column(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return value counts (``n``) per column ``position`` and an expression that casts the value to a string."""
    unpivoted = df.selectExpr(
        f"inline(array({', '.join(map(_typed_cell_sql, enumerate(df.schema)))}))"
    )
    counts = unpivoted.groupBy("position", "whole", "real", "text").agg(
        count("*").alias("n")
    )
    value_str = coalesce(
        "text", col("whole").cast("string"), col("real").cast("string")
    )
    return counts, value_str
