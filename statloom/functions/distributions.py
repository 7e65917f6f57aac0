"""Tail probability functions that Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, log, sequence, sqrt, when

# Enough terms for double precision on both sides of the cutoff between the series and the continued fraction.
ERFC_TERMS = 80
ERFC_SERIES_CUTOFF = 2.0


def erfc(z: Column) -> Column:
    """Compute the complementary error function for ``z >= 0`` by power series, or continued fraction for large ``z``."""
    term_indices = sequence(lit(ERFC_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * 2 * z * z / (2 * k + 1)
    )
    continued_fraction = aggregate(term_indices, z, lambda acc, k: z + k / 2 / acc)
    density = exp(-z * z) / math.sqrt(math.pi)
    return when(z < ERFC_SERIES_CUTOFF, 1 - 2 * z * density * series).otherwise(
        density / continued_fraction
    )


def chi_square_tail(statistic: Column, dof: int) -> Column:
    """Compute the chi-squared upper tail probability using the finite sum for integer ``dof``."""
    half_statistic = statistic / 2
    tail = erfc(sqrt(half_statistic)) if dof % 2 else lit(0.0)
    for twice_power in range(dof % 2, dof, 2):
        power = twice_power / 2
        tail = tail + exp(
            power * log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
    return when(statistic <= 0, 1.0).otherwise(tail)
