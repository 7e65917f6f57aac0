"""Row numbers, running totals and ranks for data too large to sort in one task.

A window function processes each window partition in a single task. These operators range-partition rows
by the sort order instead, process each range independently and exchange only per-range subtotals.
Grouping columns (``by``) must not contain nulls.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from statloom.functions.columns import as_column
from statloom.scratch import materialize

RANGE_ID_COLUMN = "_range"
# Number of low bits that monotonically_increasing_id() uses for the row position within a partition.
POSITION_BITS = 33


def assign_range_ids(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a ``RANGE_ID_COLUMN`` that is non-decreasing in ``order``, and materialize it to keep the ids stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_ID_COLUMN, spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers by ``order`` with one shuffle, returning the result and its row count."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_position = monotonically_increasing_id() % (1 << POSITION_BITS)
    indexed = materialize(
        sorted_df.withColumns(
            {RANGE_ID_COLUMN: spark_partition_id(), output_col: local_position}
        )
    )
    sizes = dict(indexed.groupBy(RANGE_ID_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))),
        initial=start,
    )
    range_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{RANGE_ID_COLUMN}]"
    )
    return indexed.withColumn(output_col, range_offset + col(output_col)).drop(
        RANGE_ID_COLUMN
    ), sum(sizes.values())


def head(
    df: DataFrame, order: Sequence[Column | str], n: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 0. A negative ``n`` returns all but the last ``-n``."""
    if n >= 0:
        return top_k(df, order, n, output_col).withColumn(
            output_col, (col(output_col) - 1).cast("long")
        )
    numbered, n_rows = add_row_numbers(df, order, output_col)
    return numbered.filter(col(output_col) < n_rows + n)


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1,000, Spark applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``by``, keeping each group's first row by ``order``."""
    return top_k_per_group(df, by, order, 1, "_place").drop("_place")


def running_totals(
    df: DataFrame, by: Sequence[str], order: str, weight: Column | str
) -> DataFrame:
    """Compute running totals of ``weight`` within each group.

    Adds ``before`` (the sum over preceding rows), ``total`` (the group sum) and ``least`` (the group's
    minimum ``order`` value).
    """
    partitioned = assign_range_ids(
        df.withColumn("_weight", as_column(weight)), [*by, order]
    )
    group_window = Window.partitionBy(*by)
    range_window = Window.partitionBy(*by, RANGE_ID_COLUMN)

    def sum_preceding(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def get_group_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            "total": F.sum("_weight").over(window),
            "least": F.min(order).over(window),
        }

    local_sums = partitioned.withColumn(
        "before", sum_preceding(range_window.orderBy(order))
    )
    if len(partitioned.inputFiles()) == 1:
        # Spark produced a single range partition, so no offsets are needed.
        return local_sums.withColumns(get_group_stats(range_window)).drop(
            RANGE_ID_COLUMN, "_weight"
        )
    offsets = (
        partitioned.groupBy(*by, RANGE_ID_COLUMN)
        .agg(F.sum("_weight").alias("_weight"), F.min(order).alias(order))
        .withColumns(
            {"_offset": sum_preceding(group_window.orderBy(RANGE_ID_COLUMN))}
            | get_group_stats(group_window)
        )
        .drop(order)
    )
    result = local_sums.join(offsets, [*by, RANGE_ID_COLUMN]).withColumn(
        "before", col("before") + col("_offset")
    )
    return result.drop(RANGE_ID_COLUMN, "_weight", "_offset")


def value_positions(
    df: DataFrame, by: Sequence[str], value: str, frequency: Column | int = 1
) -> DataFrame:
    """Return each group's distinct non-null values with count ``n``, offset ``before`` and group size ``total``.

    A value occupies positions ``before`` to ``before + n - 1`` of the sorted group. Pre-aggregating
    collapses any number of ties into one row. Each input row counts as ``frequency`` occurrences.
    """
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.sum(lit(frequency)).alias("n"))
    )
    return running_totals(counts, by, value, "n")


def average_ranks(
    df: DataFrame, by: Sequence[str], value: str, frequency: Column | int = 1
) -> DataFrame:
    """Return value positions with a ``rank`` averaged over ties, e.g. 10, 20, 20, 30 gives ranks 1, 2.5, 4."""
    return value_positions(df, by, value, frequency).withColumn(
        "rank", col("before") + (col("n") + 1) / 2
    )
