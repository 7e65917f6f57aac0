"""Test that results survive the loss of all executor state and are independent of input partitioning and order."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from statloom import scratch
from statloom.models.examples import Examples
from statloom.models.trees import fit_boosted_classifier
from statloom.operators import skew
from statloom.operators.graph.components import connected_components
from statloom.operators.ranking import add_row_numbers
from statloom.operators.skew import find_hot_keys, lookup_join, salted_join
from tests.comparing import assert_same_rows
from tests.losses import simulate_executor_loss, losses_in_every_step


def test_executor_loss_during_step_recomputes_shuffle(spark):
    call_counter = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_counter.add(1)
        return batches

    with losses_in_every_step():
        df = scratch.materialize(
            spark.range(0, 5, numPartitions=1)
            .mapInArrow(count_calls, "id long")
            .repartition(2)
        )
    assert (df.count(), call_counter.value) == (5, 2)


def test_components_survive_executor_loss_at_every_level(spark, many_tasks):
    chains_df = (
        spark.range(600)
        .filter("id % 200 < 199")
        .selectExpr("id AS low_id", "id + 1 AS high_id")
    )
    with losses_in_every_step():
        components_df = connected_components(chains_df).select("vertex", "component_id")
    assert_same_rows(
        components_df, [(vertex, vertex // 200 * 200) for vertex in range(600)]
    )


def test_row_numbers_are_stable_after_executor_loss(spark, many_tasks):
    numbered_df, _ = add_row_numbers(spark.range(5000), [desc("id")], "place")
    simulate_executor_loss(spark)
    assert_same_rows(
        numbered_df, [(4999 - row_number, row_number) for row_number in range(5000)]
    )


def test_model_is_independent_of_input_partitioning_and_order(spark):
    df = spark.range(500).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS features", "int(id % 7 < 3) AS label"
    )
    models = []
    for input_df in (df, df.repartition(3).sortWithinPartitions(desc("id"))):
        with Examples(input_df, "id") as examples:
            examples.rows.count()
            simulate_executor_loss(spark)
            models.append(
                fit_boosted_classifier(
                    examples, trees=2, depth=2, step_size=0.3, seed=1
                )
            )
    assert np.array_equal(models[0].threshold, models[1].threshold) and np.array_equal(
        models[0].value, models[1].value
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(900).selectExpr("if(id < 300, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = salted_join(
        left, right, "key", find_hot_keys(left, "key", limit=10), "a"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 300 + 600 and max(partition_sizes) < 0.7 * sum(
        partition_sizes
    )


def test_lookup_join_avoids_shuffling_hot_key_rows(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "count")
    assert_same_rows(
        joined_df, [(key, 1) if key % 3 else (0, 3000) for key in range(9000)]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", 0.1)
    original_observe = type(spark.range(0)).observe
    monkeypatch.setattr(
        type(spark.range(0)),
        "observe",
        lambda df, *args: original_observe(df, *args) and df,
    )
    assert scratch.materialize_with_count(spark.range(7))[1] == 7


def test_materialize_does_not_unpersist_cached_input(spark):
    cached_df = spark.range(7).cache()
    scratch.materialize_with_count(cached_df)
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
