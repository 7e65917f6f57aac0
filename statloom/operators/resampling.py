"""Permutation test and bootstrap resampling.

Neither shuffles or copies rows per replicate. Rows that are equivalent for the statistic are aggregated
into counts, and tasks sample how many rows a replicate takes from each group. This has exactly the same
distribution as resampling individual rows, at a cost nearly independent of the row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from statloom.operators.quantiles import quantile, value_at
from statloom.operators.ranking import value_positions
from statloom.scratch import materialize_with_count
from statloom.session import task_count
from statloom.sources.tables import small_table

VALUES_PER_BLOCK = 256
MAX_BLOCKS = 4096
NUMPY_URN_LIMIT = 10**9
RESAMPLES_PER_TASK = 50
# A resampled median falls this many standard deviations from the middle rank once in 10^18 draws.
MEDIAN_REACH = 9


def hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, draws: np.ndarray
) -> np.ndarray:
    """Draw a hypergeometric sample for each sample size in ``draws``, for any population size.

    Above NumPy's limit, binomial draws add or remove items at the rate expected to reach the target
    sample size, until it is met. Every step treats all items symmetrically, so the distribution is exact.
    """
    if max(n_good, n_bad) < NUMPY_URN_LIMIT:
        return rng.hypergeometric(n_good, n_bad, draws)
    population = np.array([[n_good], [n_bad]])
    sampled = np.zeros((2, len(draws)), dtype=np.int64)
    while (delta := draws - sampled.sum(axis=0)).any():
        pool = np.where(delta > 0, population - sampled, sampled)
        sampled += np.sign(delta) * rng.binomial(
            pool, np.abs(delta) / np.maximum(pool.sum(axis=0), 1)
        )
    return sampled[0]


@dataclass(frozen=True)
class _ArmStats:
    """Exact per-arm totals for one segment, with the row offsets of its blocks of distinct values."""

    n_a: int
    n_b: int
    sum_a: int
    sum_b: int
    block_starts: np.ndarray

    def summary(self) -> tuple:
        mean_a = self.sum_a / self.n_a if self.n_a else None
        mean_b = self.sum_b / self.n_b if self.n_b else None
        difference = (
            self._imbalance() / (self.n_a * self.n_b) if self.n_a and self.n_b else None
        )
        return self.n_a, self.n_b, mean_a, mean_b, difference

    def extreme_sums(self) -> tuple[Decimal, Decimal]:
        """Return the bounds on arm A's sum at or beyond which the means differ at least as much as observed."""
        n = max(self.n_a + self.n_b, 1)
        centre = (self.sum_a + self.sum_b) * self.n_a
        return Decimal((centre - self._imbalance()) // n), Decimal(
            -((-centre - self._imbalance()) // n)
        )

    def rows_from_block(
        self, block: int, permutations: int, seed: list[int]
    ) -> np.ndarray:
        """Sample the number of rows in a block assigned to arm A in each permutation.

        The block range is bisected repeatedly with a deterministic seed per split, so tasks compute
        identical results for shared splits without coordination.
        """
        draws = np.full(permutations, self.n_a)
        starts = self.block_starts
        low, high = 0, len(starts) - 1
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([*seed, low, high])
            left = hypergeometric(
                rng, starts[middle] - starts[low], starts[high] - starts[middle], draws
            )
            low, high, draws = (
                (low, middle, left) if block < middle else (middle, high, draws - left)
            )
        return draws

    def _imbalance(self) -> int:
        return abs(self.sum_a * self.n_b - self.sum_b * self.n_a)


def permutation_test(
    rows: DataFrame,
    value_col: str,
    in_arm_a: Column,
    segments: Mapping[str, Column],
    permutations: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Test whether two arms differ in the mean of an integer column, within each segment.

    ``p_value`` is the fraction of random permutations whose absolute difference is at least the observed
    one. Sums are kept as integers, so ties are detected exactly. Returns one row per segment:
    ``segment, n_a, n_b, mean_a, mean_b, difference, p_value``.
    """
    spark = rows.sparkSession
    segment_ids = array(
        *[when(condition, i) for i, condition in enumerate(segments.values())]
    )
    counts_df, n_counts = materialize_with_count(
        rows.withColumn("number", explode(segment_ids))
        .dropna(subset=["number", value_col])
        .groupBy("number", col(value_col).alias("value"))
        .agg(count_if(in_arm_a).alias("n_a"), count_if(~in_arm_a).alias("n_b"))
    )
    n_blocks = min(n_counts // VALUES_PER_BLOCK + 1, MAX_BLOCKS)
    counts_df = counts_df.withColumn("block", pmod(xxhash64("value"), lit(n_blocks)))
    arm_stats = _compute_arm_stats(counts_df, len(segments), n_blocks)

    def compute_permuted_sums(key: tuple, block_counts: pd.DataFrame) -> pd.DataFrame:
        segment_id, block = map(int, key)
        draws = arm_stats[segment_id].rows_from_block(
            block, permutations, [seed, segment_id]
        )
        rng = np.random.default_rng([seed, segment_id, block, block + 1])
        sums = _sample_sums(rng, block_counts.sort_values("value"), draws)
        return pd.DataFrame(
            {"number": segment_id, "permutation": range(permutations), "sum_a": sums}
        )

    is_extreme = (col("sum_a") <= col("low")) | (col("sum_a") >= col("high"))
    observed_df = small_table(
        spark,
        [
            (i, name, *arm_stats[i].summary(), *arm_stats[i].extreme_sums())
            for i, name in enumerate(segments)
        ],
        "number int, segment string, n_a long, n_b long, mean_a double, mean_b double, difference double, "
        "low decimal(38, 0), high decimal(38, 0)",
    )
    p_values_df = (
        counts_df.repartition(task_count(spark), "number", "block")
        .groupBy("number", "block")
        .applyInPandas(
            compute_permuted_sums, "number int, permutation int, sum_a decimal(38, 0)"
        )
        .groupBy("number", "permutation")
        .agg(F.sum("sum_a").alias("sum_a"))
        .join(observed_df.filter(col("difference").isNotNull()), "number")
        .groupBy("number")
        .agg((count_if(is_extreme) / permutations).alias("p_value"))
    )
    return observed_df.join(p_values_df, "number", "left").drop("number", "low", "high")


def _compute_arm_stats(
    counts_df: DataFrame, n_segments: int, n_blocks: int
) -> list[_ArmStats]:
    value = col("value").cast("decimal(19, 0)")
    block_totals = (
        counts_df.groupBy("number", "block")
        .agg(
            F.sum("n_a"),
            F.sum("n_b"),
            F.sum(value * col("n_a")),
            F.sum(value * col("n_b")),
        )
        .collect()
    )
    totals = np.zeros((n_segments, n_blocks, 4), dtype=object)
    for segment_id, block, *measures in block_totals:
        totals[segment_id, block] = [int(measure) for measure in measures]
    return [
        _ArmStats(*segment.sum(axis=0), np.cumsum([0, *segment[:, :2].sum(axis=1)]))
        for segment in totals
    ]


def _sample_sums(
    rng: np.random.Generator, counts: pd.DataFrame, draws: np.ndarray
) -> list[Decimal]:
    """Sample without replacement from value counts and return one sum per sample size in ``draws``."""
    values = counts["value"].tolist()
    frequencies = (counts["n_a"] + counts["n_b"]).tolist()
    remaining = sum(frequencies)
    sum_dtype = np.int64 if max(map(abs, values)) * remaining < 2**63 else object
    sums = np.zeros(len(draws), dtype=sum_dtype)
    for value, frequency in zip(values, frequencies):
        remaining -= frequency
        sampled_counts = hypergeometric(rng, frequency, remaining, draws)
        sums += sampled_counts.astype(sum_dtype) * value
        draws = draws - sampled_counts
    return [Decimal(total) for total in sums.tolist()]


def bootstrap_medians(
    rows: DataFrame, columns: Sequence[str], resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute each column's exact median and its 95% percentile bootstrap interval.

    All columns share the same row-level resamples. Values far from the median effectively never become
    a resampled median, so they are clamped to a window around it. This reduces the number of distinct
    rows to about the square root of the row count. Returns ``measure, n, median, boot_low, boot_high``.
    """
    spark, columns = rows.sparkSession, list(columns)
    middle = col("total") / 2
    margin = MEDIAN_REACH * (sqrt("total") / 2 + 1)
    column_stats = (
        value_positions(
            rows.unpivot([], columns, "measure", "value"), ["measure"], "value"
        )
        .groupBy("measure")
        .agg(
            F.max("total"),
            quantile(0.5),
            value_at(greatest(middle - margin, lit(0))),
            value_at(middle + margin),
        )
        .collect()
    )
    medians = dict.fromkeys(columns, (0, None))
    clamped = {name: col(name) for name in columns}
    for name, n, median, low, high in column_stats:
        medians[name] = (n, median)
        clamped[name] = (
            when(col(name) < low, low).when(col(name) > high, high).otherwise(col(name))
        )

    def compute_batch_medians(key: tuple, row_counts: pd.DataFrame) -> pd.DataFrame:
        resample_ids = range(key[0], min(key[0] + RESAMPLES_PER_TASK, resamples))
        return _resampled_medians(
            row_counts.sort_values(columns), columns, resample_ids, seed
        )

    intervals_df = (
        rows.groupBy(
            *[value.cast("double").alias(name) for name, value in clamped.items()]
        )
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_first",
            explode(sequence(lit(0), lit(resamples - 1), lit(RESAMPLES_PER_TASK))),
        )
        .repartition(task_count(spark), "_first")
        .groupBy("_first")
        .applyInPandas(compute_batch_medians, "measure string, median double")
        .groupBy("measure")
        .agg(sort_array(collect_list("median")).alias("medians"))
        .selectExpr(
            "measure",
            "medians[size(medians) * 25 div 1000] AS boot_low",
            "medians[size(medians) * 975 div 1000] AS boot_high",
        )
    )
    summaries = [(name, *summary) for name, summary in medians.items()]
    return small_table(spark, summaries, "measure string, n long, median double").join(
        intervals_df, "measure", "left"
    )


def _resampled_medians(
    row_counts: pd.DataFrame, columns: list[str], numbers: range, seed: int
) -> pd.DataFrame:
    counts = row_counts["_rows"].to_numpy()
    ordered = {
        name: row_counts[name]
        .reset_index(drop=True)
        .dropna()
        .sort_values(kind="stable")
        for name in columns
    }
    medians = []
    for resample_id in numbers:
        sampled_counts = np.random.default_rng([seed, resample_id]).multinomial(
            counts.sum(), counts / counts.sum()
        )
        for name, values in ordered.items():
            cum_counts = np.cumsum(sampled_counts[values.index])
            if len(cum_counts) and cum_counts[-1]:
                median_idx = np.searchsorted(
                    cum_counts,
                    [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2],
                    side="right",
                )
                medians.append((name, values.to_numpy()[median_idx].mean()))
    return pd.DataFrame(medians, columns=["measure", "median"])
