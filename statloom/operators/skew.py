"""Key salting for data skew that adaptive query execution (AQE) cannot handle.

AQE splits join partitions by input size. It does not detect keys whose few input rows fan out into
many output rows, or skewed groups in a cogroup. This module splits such keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from statloom.scratch import materialize, materialize_with_count
from statloom.session import task_count

SALT = "_salt"
BROADCAST_ROWS = 500_000
MOST_USED_KEYS = 100_000
FEW_USES = 1_000


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    materialized_df, count = materialize_with_count(narrow_df)
    return broadcast(materialized_df) if count <= BROADCAST_ROWS else materialized_df


class LookupTable:
    """A materialized table with one narrow row per key, where ``count_col`` counts the rows referencing that key.

    A small table is broadcast in full. For a large table only the hot keys are broadcast, so their rows
    avoid the shuffle. On large inputs, no shuffled key can then account for more than 1/100,000 of the rows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], count_col: str) -> None:
        self.keys, (self.table, count) = list(keys), materialize_with_count(table)
        hot_keys = (
            self.table.filter(col(count_col) > FEW_USES)
            .orderBy(desc(count_col))
            .limit(MOST_USED_KEYS)
        )
        self.hot = broadcast(materialize(hot_keys)) if count > BROADCAST_ROWS else None

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner and left joins."""
        if self.hot is None:
            return rows.join(broadcast(self.table), self.keys, how)
        non_hot_df = rows.join(self.hot.select(self.keys), self.keys, "left_anti")
        return rows.join(self.hot, self.keys).unionByName(
            non_hot_df.join(self.table, self.keys, how)
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`LookupTable`."""
    return LookupTable(table, keys, count_col).join(rows)


def find_hot_keys(rows: DataFrame, key: str, limit: int) -> DataFrame | None:
    """Return keys with more than ``limit`` rows and their salt bucket count (``parts``), or None if there are none."""
    key_counts = rows.groupBy(key).count().filter(col("count") > limit)
    hot_keys, count = materialize_with_count(
        key_counts.select(key, ceil(col("count") / limit).alias("parts"))
    )
    return hot_keys if count else None


def salt_hot_keys(
    rows: DataFrame, key: str, hot_keys: DataFrame | None, salt_by: Column | str
) -> DataFrame:
    """Add ``SALT``, distributing each hot key's rows across its salt buckets by the hash of ``salt_by``."""
    return _with_salt(rows, key, hot_keys, pmod(xxhash64(salt_by), col("_parts")))


def replicate_hot_keys(
    rows: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Add ``SALT``, replicating each hot key's rows once per salt bucket."""
    return _with_salt(rows, key, hot_keys, explode(sequence(lit(0), col("_parts") - 1)))


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    salt_by: Column | str,
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys in ``skewed_df`` and replicating them in ``other_df``."""
    if hot_keys is None:
        return skewed_df.join(other_df, key)
    # An explicit partition count prevents AQE from coalescing partitions when the join input looks small.
    n_partitions = task_count(skewed_df.sparkSession)
    left = salt_hot_keys(skewed_df, key, hot_keys, salt_by).repartition(
        n_partitions, key, SALT
    )
    right = replicate_hot_keys(other_df, key, hot_keys).repartition(
        n_partitions, key, SALT
    )
    return left.join(right.hint("merge"), [key, SALT]).drop(SALT)


def _with_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame | None, salt: Column
) -> DataFrame:
    if hot_keys is None:
        return rows.withColumn(SALT, lit(0))
    return (
        rows.join(hot_keys.toDF(key, "_parts"), key, "left")
        .fillna(1, ["_parts"])
        .withColumn(SALT, salt)
        .drop("_parts")
    )
