"""Univariate feature scoring against a binary (0/1) label.

Input is in long format, with one feature ``value`` per row, so one query plan scores any number of features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    log,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from statloom.operators.metrics import class_counts
from statloom.operators.ranking import running_totals

DECIMALS = 10


def mutual_information(
    df: DataFrame, by: Sequence[str], label_col: str, bins: int = 10
) -> DataFrame:
    """Compute the ``mutual_information``, in nats, between the label and equal-frequency bins of ``value``.

    Bins are assigned by the fraction of smaller values, so tied values always share a bin.
    """
    n_rows = col("positives") + col("negatives")
    binned_df = (
        running_totals(class_counts(df, [*by, "value"], label_col), by, "value", n_rows)
        .groupBy(*by, expr(f"{bins:d} * before div total"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    feature_window = Window.partitionBy(*by)

    def mi_term(count: Column) -> Column:
        total = F.sum(n_rows).over(feature_window)
        class_total = F.sum(count).over(feature_window)
        return zeroifnull(
            count / total * log(try_divide(count / n_rows, class_total / total))
        )

    terms_df = binned_df.select(
        *by, (mi_term(col("positives")) + mi_term(col("negatives"))).alias("term")
    )
    return terms_df.groupBy(*by).agg(
        F.round(F.sum("term"), DECIMALS).alias("mutual_information")
    )


def variance_scores(df: DataFrame, by: Sequence[str], label_col: str) -> DataFrame:
    """Compute the ANOVA ``f_score`` and, for non-negative features, the ``chi_square`` of class sums in one pass."""
    positive, negative = (
        when(col(label_col) == label, col("value").cast("double")) for label in (1, 0)
    )
    n = F.count(positive) + F.count(negative)
    ss_between = (
        F.pow(avg(positive) - avg(negative), 2)
        * F.count(positive)
        * try_divide(F.count(negative), n)
    )
    ss_within = var_pop(positive) * F.count(positive) + var_pop(negative) * F.count(
        negative
    )
    return df.groupBy(*by).agg(
        try_divide(ss_between * (n - 2), ss_within).alias("f_score"),
        when(F.min("value") >= 0, try_divide(ss_between, avg("value"))).alias(
            "chi_square"
        ),
    )
