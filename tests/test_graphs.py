"""Test graph metrics against a reference breadth-first search from every vertex."""

import random
import time
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from statloom.operators.graph.components import label_components, connected_components
from statloom.operators.graph.edges import links_from_adjacency, undirected_edges
from statloom.scratch import scratch_scope
from tests import brute_force
from tests.comparing import assert_same_rows

EDGE_SCHEMA = "low_id long, high_id long"


def build_mixed_graph():
    """Return an edge list containing a star with extra random edges, a cycle, a grid and an isolated edge."""
    rng = random.Random(0)
    edges = [(0, spoke) for spoke in range(1, 30)] + [
        tuple(rng.sample(range(1, 70), 2)) for _ in range(90)
    ]
    edges += [(100 + i, 100 + (i + 1) % 13) for i in range(13)]
    edges += [
        (200 + i, 200 + i + step)
        for i in range(12)
        for step in (1, 4)
        if i + step < 12 and (i % 4, step) != (3, 1)
    ]
    return sorted({tuple(sorted(edge)) for edge in [*edges, (-5, 2**60)]})


def count_path_lengths(edges):
    adjacency = brute_force.build_adjacency(edges)
    return Counter(
        d
        for source in adjacency
        for d in brute_force.shortest_paths(adjacency, source)[0].values()
        if d
    )


def list_shuffle_files(spark):
    """Return the paths of the shuffle data files currently on disk."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_adjacency_lists_become_distinct_edges(frame):
    adjacency_df = frame(
        [("ann", ["bo", "bo", "ann", None]), ("bo", ["ann", "cy"]), ("cy", None)],
        "vertex string, neighbours array<string>",
    )
    assert_same_rows(
        undirected_edges(links_from_adjacency(adjacency_df)),
        [("ann", "bo", 3), ("bo", "cy", 1)],
    )


def test_label_components_handles_long_chain_with_small_merge_limit(frame, many_tasks):
    edges = build_mixed_graph() + [(1000 + i, 1001 + i) for i in range(1500)]
    labels = label_components(frame(edges, EDGE_SCHEMA), arcs_per_merge=50).toPandas()
    actual = [set(members) for _, members in labels.groupby("label")["vertex"]]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, brute_force.components(brute_force.build_adjacency(edges)))
    )


def test_label_components_converges_in_one_level_when_edges_fit_one_merge(
    frame, many_tasks
):
    with scratch_scope() as tables:
        labels_df = label_components(
            frame([(i, i + 1) for i in range(1500)], EDGE_SCHEMA)
        )
        assert labels_df.selectExpr("count(*)", "count(DISTINCT label)").first() == (
            1501,
            1,
        )
        assert len([df for df in tables if df is not labels_df]) == 2


def test_components_are_computed_per_graph_with_one_flagged_largest(frame):
    edges_df = frame(
        [("x", 3, 4), ("x", 1, 9), ("y", 1, 3), ("y", 3, 4)],
        f"network string, {EDGE_SCHEMA}",
    )
    assert_same_rows(
        connected_components(edges_df, ["network"]),
        [
            ("x", 1, 1, 2, True),
            ("x", 9, 1, 2, True),
            ("x", 3, 3, 2, False),
            ("x", 4, 3, 2, False),
        ]
        + [("y", vertex, 1, 3, True) for vertex in (1, 3, 4)],
    )


def network(table, name):
    edges = table("graph_edges").query("network == @name").dropna()
    return brute_force.build_adjacency(
        zip(
            edges["src"].astype("int64").tolist(), edges["dst"].astype("int64").tolist()
        )
    )
