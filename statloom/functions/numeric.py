"""Finiteness checks, bucketing, binarization and deterministic random values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    exp,
    expr,
    forall,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from statloom.functions.columns import as_column, quoted

INFINITY = float("inf")
# A cast alone would also accept whitespace, hexadecimal numbers and type suffixes.
NON_DECIMAL_PATTERN = r"[^0-9.eE+-]"


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -INFINITY) & (value < INFINITY)


def all_finite(*col_names: str) -> Column:
    """Check that all given columns are finite, in a form that supports predicate pushdown."""
    predicate_template = (
        "{0} IS NOT NULL AND {0} > double('-inf') AND {0} < double('inf')"
    )
    return expr(
        " AND ".join(predicate_template.format(quoted(name)) for name in col_names)
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_decimals(strings: Column) -> Column:
    """Parse a string array as doubles. Return null unless all are finite and in decimal or scientific notation."""
    numbers = strings.try_cast("array<double>")
    return when(
        ~array_join(strings, "").rlike(NON_DECIMAL_PATTERN)
        & forall(numbers, is_finite),
        numbers,
    )


def binarize(value: Column | str, threshold: Column | float) -> Column:
    """Return 1 if the value is strictly greater than ``threshold``, otherwise 0. Nulls are preserved."""
    return (as_column(value) > threshold).cast("int")


def band(
    value: Column | str, bands: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the highest ``(bound, label)`` pair with ``value >= bound``, or ``default_label``."""
    value = as_column(value)
    cases = [
        when(value >= bound, label) for bound, label in sorted(bands, reverse=True)
    ]
    return coalesce(*cases, lit(default_label))


def rescale(
    value: Column | str, source_range: Sequence[float], target_range: Sequence[float]
) -> Column:
    """Rescale linearly between ``(low, high)`` ranges. Return the target's low end if either has zero width."""
    (low, high), (new_low, new_high) = source_range, target_range
    if low == high or new_low == new_high:
        return lit(new_low).cast("double")
    return (as_column(value).cast("double") - low) * (new_high - new_low) / (
        high - low
    ) + new_low


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + exp(-log_odds))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the seed and the row's keys."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that is deterministic across row orders, file layouts and task retries."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
