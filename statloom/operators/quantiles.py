"""Exact quantiles and order statistics.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These operators compute
the same results from the distributed output of ``value_positions``, so they scale to any group size.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, when

from statloom.functions.numeric import is_finite
from statloom.operators.ranking import value_positions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_at(position: Column, value: str = "value") -> Column:
    """Return an aggregate over ``value_positions`` that selects the value at a zero-based sorted position."""
    return F.max(when(col("before") <= position, col(value)))


def quantile(share: float, value: str = "value") -> Column:
    """Return an aggregate over ``value_positions`` that linearly interpolates the value at ``share * (total - 1)``."""
    position = (col("total") - 1) * share
    lower = value_at(floor(position), value).cast("double")
    upper = value_at(ceil(position), value).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and one quantile per entry of ``probabilities`` for each group with non-null values."""
    quantile_exprs = [
        quantile(probability, value).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        value_positions(df, by, value)
        .groupBy(*by)
        .agg(F.max("total").alias("n"), *quantile_exprs)
    )


def evenly_spaced_values(
    positions: DataFrame, by: str, n_bins: int
) -> dict[object, np.ndarray]:
    """Return the middle value of each of ``n_bins`` equal-frequency bins per group, given its value positions.

    Results are collected to the driver, so the number of groups should be small.
    """

    def count_midpoints_before(position: str) -> Column:
        return expr(f"({2 * n_bins} * ({position}) + total - 1) div (2 * total)")

    counts = positions.select(
        by,
        "value",
        (count_midpoints_before("before + n") - count_midpoints_before("before")).alias(
            "times"
        ),
    )
    groups = (
        counts.filter("times > 0")
        .toArrow()
        .to_pandas()
        .sort_values("value")
        .groupby(by)
    )
    return {
        key: np.repeat(group["value"].to_numpy(), group["times"])
        for key, group in groups
    }


def column_quantile(df: DataFrame, column: str, share: float) -> float | None:
    """Compute an exact quantile of a column's finite values."""
    return _column_statistic(df, column, quantile(share))


def winsorization_cutoff(df: DataFrame, column: str, top_percent: int) -> float | None:
    """Return the largest finite value after excluding the top ``top_percent`` percent, rounded down to whole rows."""
    return _column_statistic(
        df, column, value_at(expr(f"total - total * {top_percent:d} div 100 - 1"))
    )


def _column_statistic(df: DataFrame, column: str, statistic: Column) -> float | None:
    finite_values = df.filter(is_finite(column)).select(
        lit(column).alias("name"), col(column).alias("value")
    )
    return value_positions(finite_values, ["name"], "value").agg(statistic).first()[0]
