"""Contingency tables, the chi-squared test and multiple testing corrections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from statloom.functions.distributions import chi_square_tail
from statloom.operators.ranking import value_positions
from statloom.scratch import materialize_with_count

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-12


@dataclass(frozen=True)
class Factor:
    """A categorical variable with declared levels, keyed by label. Rows that match no level are not counted."""

    value: Column
    levels: dict[str, object]

    def conditions(self) -> list[Column]:
        return [self.value == level for level in self.levels.values()]


def crosstab(
    df: DataFrame, row_factor: Factor, column_factor: Factor, label_col: str
) -> DataFrame:
    """Build a contingency table with marginal totals.

    Returns a row per ``row_factor`` level plus 'All', and a column per ``column_factor`` level plus ``n_all``.
    """
    counts_df, grid = _count_cells(df, row_factor, column_factor, by=())
    grid = dict(zip(row_factor.levels, grid)) | {
        "All": [sum(column) for column in zip(*grid)]
    }
    row_structs = [
        struct(
            lit(label).alias(label_col),
            *[
                count.alias(column_name)
                for column_name, count in zip(column_factor.levels, counts)
            ],
            sum(counts).alias("n_all"),
        )
        for label, counts in grid.items()
    ]
    return counts_df.select(inline(array(*row_structs)))


def chi_square_test(
    df: DataFrame, row_factor: Factor, column_factor: Factor, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-squared test of independence without continuity correction.

    Returns ``n, chi_square, dof, p_value`` per group. If any level has no observations, the test is
    undefined: ``dof`` is 0, and ``chi_square`` and ``p_value`` are null.
    """
    counts_df, grid = _count_cells(df, row_factor, column_factor, by)
    row_totals = [sum(row) for row in grid]
    column_totals = [sum(column) for column in zip(*grid)]
    n = sum(row_totals)
    statistic = lit(0.0)
    for row, row_total in zip(grid, row_totals):
        for observed, column_total in zip(row, column_totals):
            expected = row_total.cast("double") * column_total / n
            statistic += F.pow(observed - expected, 2) / expected
    dof = (len(row_totals) - 1) * (len(column_totals) - 1)
    is_testable = least(*row_totals, *column_totals) > 0
    return (
        counts_df.select(
            *by,
            n.alias("n"),
            when(is_testable, statistic).alias("chi_square"),
            when(is_testable, dof).otherwise(0).alias("dof"),
        )
        .withColumn("p_value", chi_square_tail(col("chi_square"), dof))
        .withColumn(
            "p_value", when(col("p_value") < MIN_P_VALUE, 0.0).otherwise(col("p_value"))
        )
    )


def correct_for_multiple_tests(tests_df: DataFrame, alpha: float) -> DataFrame:
    """Flag significant results after multiple testing correction, dropping rows with a null ``p_value``.

    ``bonferroni`` controls the family-wise error rate at ``alpha``, and ``discovery`` controls the
    false discovery rate using the Benjamini-Hochberg step-up procedure.
    """
    p_value = col("p_value")
    tests_df, n_tests = materialize_with_count(tests_df.filter(p_value.isNotNull()))
    ranked_df = value_positions(
        tests_df.withColumn("family", lit(0)), ["family"], "p_value"
    )
    passing_df = ranked_df.filter(
        p_value <= alpha * (col("before") + col("n")) / col("total")
    )
    fdr_cutoff = passing_df.agg(F.max(p_value)).first()[0]
    return tests_df.withColumns(
        {
            "bonferroni": p_value <= alpha / max(n_tests, 1),
            "discovery": lit(False) if fdr_cutoff is None else p_value <= fdr_cutoff,
        }
    )


def _count_cells(
    df: DataFrame, row_factor: Factor, column_factor: Factor, by: Sequence[str]
) -> tuple[DataFrame, list[list[Column]]]:
    """Return a DataFrame with one row per group and one count column per cell, plus those columns as a grid."""
    counts = {
        f"_cell_{i}_{j}": count_if(in_row & in_column)
        for i, in_row in enumerate(row_factor.conditions())
        for j, in_column in enumerate(column_factor.conditions())
    }
    grid = [
        [col(f"_cell_{i}_{j}") for j in range(len(column_factor.levels))]
        for i in range(len(row_factor.levels))
    ]
    return (
        df.groupBy(*by).agg(*[count.alias(name) for name, count in counts.items()]),
        grid,
    )
