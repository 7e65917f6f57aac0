"""Helpers for building expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Wide projections use SQL because it needs only one JVM call."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of re-evaluating it."""
    return explode(array(value))
