"""Binned counts for histograms and hexagonal density plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from statloom.functions.numeric import all_finite, finite_or_null, is_finite, rescale
from statloom.sources.tables import small_table


def compute_histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins.

    The last bin includes its upper edge, and a constant column uses a range of width 1 centred on its value.
    Returns ``column_name, bin_no, bin_low, bin_high, n_values``; columns with no finite values are omitted.
    """
    column_ranges = df.agg(
        *[_min_max(finite_or_null(name)) for name in columns]
    ).first()
    bin_rows, bin_exprs = [], []
    for position, (name, (low, high)) in enumerate(zip(columns, column_ranges)):
        if low is None:
            bin_exprs.append(lit(None).cast("int"))
            continue
        if low == high:
            low, high, bin_no = low - 0.5, high + 0.5, lit(n_bins // 2)
        elif isinstance(df.schema[name].dataType, IntegralType):
            offset = F.col(name).cast("decimal(20, 0)") - low
            bin_no = call_function("div", offset * n_bins, expr(str(high - low)))
        else:
            bin_no = floor((F.col(name) - low) / (high - low) * n_bins)
        bin_exprs.append(
            when(is_finite(name), least(bin_no, lit(n_bins - 1)).cast("int"))
        )
        edges = [low + i * (high - low) / n_bins for i in range(n_bins + 1)]
        bin_rows += [(position, name, i, edges[i], edges[i + 1]) for i in range(n_bins)]
    binned_df = df.select(posexplode(array(*bin_exprs)).alias("position", "bin_no"))
    schema = (
        "position int, column_name string, bin_no int, bin_low double, bin_high double"
    )
    return (
        small_table(df.sparkSession, bin_rows, schema)
        .join(
            binned_df.groupBy("position", "bin_no").count(),
            ["position", "bin_no"],
            "left",
        )
        .select(
            "column_name",
            "bin_no",
            "bin_low",
            "bin_high",
            zeroifnull("count").alias("n_values"),
        )
    )


def hexbin(df: DataFrame, x: str, y: str, grid_size: int = 20) -> DataFrame:
    """Count points in regular hexagonal bins, with ``grid_size`` hexagons across the range of ``x``.

    Centres lie on two rectangular lattices offset by half a cell. Each point is assigned to the nearest
    centre, with ties broken by lowest column, then lowest row. Returns
    ``hex_col, hex_row, centre_x, centre_y, n`` for non-empty bins.
    """
    points_df = df.filter(all_finite(x, y))
    x_range, y_range = points_df.agg(_min_max(F.col(x)), _min_max(F.col(y))).first()
    width = grid_size
    height = int(grid_size / math.sqrt(3))
    u, v = F.col("u"), F.col("v")

    def build_candidate(col: Column, row: Column) -> Column:
        sq_distance = (u - col / 2) * (u - col / 2) + 3 * (v - row / 2) * (v - row / 2)
        return struct(
            sq_distance.alias("d"),
            col.cast("int").alias("hex_col"),
            row.cast("int").alias("hex_row"),
        )

    corner_candidate = build_candidate(2 * ceil(u - 0.5), 2 * ceil(v - 0.5))
    offset_candidate = build_candidate(
        greatest(2 * ceil(u) - 1, lit(1)), greatest(2 * ceil(v) - 1, lit(1))
    )
    return (
        points_df.select(
            rescale(x, x_range, (0, width)).alias("u"),
            rescale(y, y_range, (0, height)).alias("v"),
        )
        .select(least(corner_candidate, offset_candidate).alias("nearest"))
        .groupBy("nearest.hex_col", "nearest.hex_row")
        .agg(count("*").alias("n"))
        .select(
            "hex_col",
            "hex_row",
            rescale("hex_col", (0, 2 * width), x_range).alias("centre_x"),
            rescale("hex_row", (0, 2 * height), y_range).alias("centre_y"),
            "n",
        )
    )


def _min_max(column: Column) -> Column:
    return struct(F.min(column), F.max(column))
