"""Pearson and Spearman correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sqrt, struct, try_divide

from statloom.operators.ranking import average_ranks
from statloom.operators.skew import LookupTable
from statloom.scratch import materialize
from statloom.sources.tables import small_table

DECIMALS = 6


def compute_correlations(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, over the rows where neither is null.

    Spearman's is ``1 - 6 * sum(d^2) / (n * (n^2 - 1))`` on average ranks, with no tie correction.
    Returns ``x_name, y_name, n, pearson, spearman``. Both coefficients are null with fewer than two rows,
    and Pearson's is null if either column is constant. The input is scanned once, and duplicate points
    are aggregated into counts before any join.
    """
    pair_structs = [
        struct(lit(pair_id).alias("pair"), col(x).alias("x"), col(y).alias("y"))
        for pair_id, (x, y) in enumerate(column_pairs)
    ]
    points_df = materialize(
        df.select(inline(array(*pair_structs)))
        .dropna()
        .groupBy("pair", "x", "y")
        .count()
    )
    values_df = points_df.unpivot(["pair", "count"], ["x", "y"], "axis", "value")
    ranks_df = average_ranks(values_df, ["pair", "axis"], "value", col("count"))
    # Subtract the minimum so that a large common offset does not cause precision loss in the sums of squares.
    shifted = (col("value").cast("double") - col("least")).alias("rise")
    lookup = LookupTable(
        ranks_df.select("pair", "axis", "value", "n", "rank", shifted),
        ["pair", "axis", "value"],
        "n",
    )
    for axis in ("x", "y"):
        joined_df = lookup.join(
            points_df.withColumnRenamed(axis, "value").withColumn("axis", lit(axis))
        )
        points_df = joined_df.drop("axis", "value", "n").withColumnsRenamed(
            {"rank": f"{axis}_rank", "rise": axis}
        )

    x = col("x")
    y = col("y")
    n = F.sum("count").cast("double")

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * col("count")) / n

    def covariance(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    pearson = try_divide(covariance(x, y), sqrt(covariance(x, x) * covariance(y, y)))
    spearman = 1 - try_divide(
        6 * weighted_mean(F.pow(col("x_rank") - col("y_rank"), 2)), n * n - 1
    )
    coefficients_df = points_df.groupBy("pair").agg(
        F.sum("count").alias("n"),
        F.round(pearson, DECIMALS).alias("pearson"),
        F.round(spearman, DECIMALS).alias("spearman"),
    )
    pair_rows = [(pair_id, x, y) for pair_id, (x, y) in enumerate(column_pairs)]
    pairs_df = small_table(
        df.sparkSession, pair_rows, "pair int, x_name string, y_name string"
    )
    return pairs_df.join(coefficients_df, "pair", "left").fillna(0, ["n"]).drop("pair")
