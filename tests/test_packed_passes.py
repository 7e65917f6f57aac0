"""Test how repeated passes over packed blocks are distributed across tasks, using synthetic data."""

import numpy as np
from pyspark import TaskContext

from statloom.models.examples import PackedBlocks


def build_packed_blocks(spark, n_blocks, pack_counter):
    def pack_block(features, labels):
        pack_counter.add(1)
        return features.T, labels

    df = spark.range(0, 5000, numPartitions=n_blocks).selectExpr(
        "array(sin(id), cos(id)) AS features", "id AS label"
    )
    return PackedBlocks.of(df, n_blocks, pack_block)


def test_cached_blocks_are_coalesced_without_changing_sums(spark):
    n_cores = spark.sparkContext.defaultParallelism
    pack_counter = spark.sparkContext.accumulator(0)

    def sum_and_tag_partition(columns, labels):
        return np.r_[
            columns @ labels, np.arange(3 * n_cores) == TaskContext.get().partitionId()
        ]

    with build_packed_blocks(spark, 3 * n_cores, pack_counter) as blocks:
        first = blocks.total(sum_and_tag_partition)
        second = blocks.total(sum_and_tag_partition)
    assert first[:2].tolist() == second[:2].tolist()
    assert np.count_nonzero(second[2:]) == n_cores
    assert second[2:].sum() == pack_counter.value == 3 * n_cores


def test_blocks_recomputed_in_coalesced_tasks_give_same_sums(spark):
    n_blocks = 3 * spark.sparkContext.defaultParallelism
    pack_counter = spark.sparkContext.accumulator(0)
    with build_packed_blocks(spark, n_blocks, pack_counter) as blocks:
        first = blocks.total(np.matmul)
        blocks._cells.unpersist(blocking=True)
        assert (
            blocks.total(np.matmul).tolist() == first.tolist()
            and pack_counter.value == 2 * n_blocks
        )
        assert sorted(
            row["number"] for row in blocks._cells.coalesce(2).collect()
        ) == list(range(n_blocks))
