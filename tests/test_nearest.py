"""Test nearest-neighbour joins against brute-force search. Small integer coordinates make ties common."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from statloom.operators import nearest
from statloom.operators.cells import find_nearest_points
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def find_nearest_ids(queries, targets, radius):
    distances = np.sqrt(((queries[:, None] - targets[None]) ** 2).sum(axis=2))
    return [
        int(row.argmin()) if len(row) and row.min() <= radius else None
        for row in distances
    ]


def generate_clustered_points(rng, n, dimensions):
    points = rng.integers(-8, 8, (n, dimensions)) * rng.choice([1.0, 1.0, 30.0], (n, 1))
    points[: n // 3] = 0
    return rng.permutation(points)


@pytest.mark.parametrize("seed", range(20))
def test_find_nearest_points_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    dimensions = seed % 4 + 1
    radius = [3.0, math.inf][seed % 2]
    targets = rng.permutation(
        np.unique(generate_clustered_points(rng, 500, dimensions), axis=0)
    )
    queries = generate_clustered_points(rng, 300, dimensions) + seed % 3 / 2
    indices, _ = find_nearest_points(queries, np.full(300, radius), targets)
    assert [i if i >= 0 else None for i in indices] == find_nearest_ids(
        queries, targets, radius
    )


@pytest.mark.parametrize(
    "n_targets, radius, targets_per_task",
    [(700, 4.0, 1000), (700, math.inf, 1000), (700, 4.0, 10), (0, 4.0, 1000)],
)
def test_euclidean_join_matches_brute_force(
    frame, monkeypatch, n_targets, radius, targets_per_task
):
    monkeypatch.setattr(nearest, "TARGETS_PER_TASK", targets_per_task)
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", 50)
    rng = np.random.default_rng(1)
    queries = generate_clustered_points(rng, 600, 3)
    targets = generate_clustered_points(rng, n_targets, 3)
    query_df, target_df = (
        frame(
            [(i, *point) for i, point in enumerate(points)],
            "id int, x double, y double, z double",
        )
        for points in (queries, targets)
    )
    matched = nearest.match_nearest_euclidean(
        query_df, target_df.withColumn("match", struct("id")), ["x", "y", "z"], radius
    )
    assert_same_rows(
        matched.select("id", "match.id"),
        enumerate(find_nearest_ids(queries, targets, radius)),
    )


@pytest.mark.parametrize("n_targets, radius", [(200, 2.0), (4, math.inf)])
def test_1d_join_matches_brute_force(frame, n_targets, radius):
    rng = np.random.default_rng(2)
    queries = rng.integers(-500, 500, (900, 1)).astype(float)
    targets = 2 * generate_clustered_points(rng, n_targets, 1)
    query_df, target_df = (
        frame(
            [(i, x, 0) for i, (x,) in enumerate(points)], "id int, x double, line int"
        )
        for points in (queries, targets)
    )
    other_group_df = query_df.withColumn("line", lit(1))
    matched = nearest.match_nearest_1d(
        query_df,
        target_df.union(other_group_df).withColumn("match", struct("id")),
        "x",
        "line",
        radius,
    )
    assert_same_rows(
        matched.select("id", "match.id"),
        enumerate(find_nearest_ids(queries, targets, radius)),
    )
