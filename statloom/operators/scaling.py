"""Feature imputation and scaling, fitted in one aggregation and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    posexplode,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from statloom.functions.columns import quoted, sql_double
from statloom.functions.numeric import is_finite

MEAN = "avg(cell)"
MINIMUM = "min(cell)"
RANGE = "max(cell) - min(cell)"
# Merging partial moments can give a constant column a tiny nonzero stddev, so check min < max explicitly.
SAMPLE_STD = "if(min(cell) < max(cell), stddev_samp(cell), 0D)"
POPULATION_STD = "if(min(cell) < max(cell), stddev_pop(cell), 0D)"


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(x - offset) / spread`` without clipping. Columns with zero spread map to 0."""

    columns: list[str]
    offsets: list[float]
    spreads: list[float]

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled column."""
        return [
            (
                f"({quoted(name)} - {sql_double(offset)}) / {sql_double(spread)}"
                if spread
                else "0D"
            )
            for name, offset, spread in zip(self.columns, self.offsets, self.spreads)
        ]

    def array(self) -> Column:
        """Return the scaled columns as a single array column."""
        return expr(f"array({', '.join(self.expressions())})")

    def scale(self, column: str, values: np.ndarray) -> np.ndarray:
        """Scale a NumPy array using the parameters fitted for ``column``."""
        index = self.columns.index(column)
        spread = self.spreads[index]
        return (
            (values - self.offsets[index]) / spread if spread else np.zeros(len(values))
        )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles without scaling."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's finite values to [0, 1]."""
    return Scaler(
        list(columns),
        *_finite_statistics(df, to_double_array(columns), len(columns), MINIMUM, RANGE),
    )


def fit_z_score(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that standardises each column's finite values to mean 0 and sample standard deviation 1."""
    return Scaler(
        list(columns),
        *_finite_statistics(
            df, to_double_array(columns), len(columns), MEAN, SAMPLE_STD
        ),
    )


def impute_and_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column mean, then apply min-max scaling.

    Null and non-finite values count as missing, and an entirely missing column is filled with 0. Adds
    the arrays ``imputed`` and ``scaled``, and the missing value count ``n_imputed``.
    """
    values = to_double_array(columns)
    means, mins, ranges = (
        expr(f"array({', '.join(map(sql_double, statistic))})")
        for statistic in _finite_statistics(
            df, values, len(columns), MEAN, MINIMUM, RANGE
        )
    )
    imputed = transform(values, lambda x, i: when(is_finite(x), x).otherwise(means[i]))
    scaled = transform(
        "imputed", lambda x, i: zeroifnull(try_divide(x - mins[i], ranges[i]))
    )
    n_missing = size(F.filter(values, lambda x: ~is_finite(x)))
    return df.withColumns({"imputed": imputed, "n_imputed": n_missing}).withColumn(
        "scaled", scaled
    )


def standardize_globally(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add an array column standardised by the mean and population standard deviation of all finite elements."""
    values = col(input_col).cast("array<double>")
    elements_df = df.select(explode(values).alias("cell")).filter(is_finite("cell"))
    mean, stddev = elements_df.selectExpr(MEAN, POPULATION_STD).first()
    return df.withColumn(
        output_col,
        transform(
            values, lambda x: when(is_finite(x), (x - mean) / stddev if stddev else 0.0)
        ),
    )


def _finite_statistics(
    df: DataFrame, values: Column, array_size: int, *statistics: str
) -> list[list[float]]:
    """Compute each statistic over the finite values at each array position, defaulting to 0 if undefined.

    Grouping by position keeps the query plan size independent of the number of columns.
    """
    elements_df = df.select(posexplode(values).alias("position", "cell")).filter(
        is_finite("cell")
    )
    results = [[0.0] * array_size for _ in statistics]
    for position, *aggregates in (
        elements_df.groupBy("position").agg(*map(expr, statistics)).collect()
    ):
        for result, value in zip(results, aggregates):
            result[position] = value or 0.0
    return results
