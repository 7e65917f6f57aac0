"""Rarity scoring based on group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from statloom.scratch import materialize_with_metrics


def rarity_score_sql(size: str, smallest: int | None, largest: int | None) -> str:
    """Build SQL that scales group size from 0 (``largest``) to 1 (``smallest``), or gives null if they are equal."""
    return (
        "double(NULL)"
        if smallest == largest
        else f"({largest}L - {size}) / {largest - smallest}L"
    )


def filter_rare_rows(df: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    """Return rows whose group has a rarity score of at least ``threshold``, adding ``group_size`` and ``score``.

    Groups are filtered before the join, so large groups are never joined back to their rows.
    """
    group_sizes, size_bounds = materialize_with_metrics(
        df.groupBy(*by).agg(count("*").alias("group_size")),
        smallest=F.min("group_size"),
        largest=F.max("group_size"),
    )
    scored_groups = group_sizes.withColumn(
        "score", expr(rarity_score_sql("group_size", **size_bounds))
    )
    return df.join(scored_groups.filter(col("score") >= threshold), list(by))
