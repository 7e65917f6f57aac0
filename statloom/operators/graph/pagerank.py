"""PageRank of an undirected graph, with a guaranteed error bound."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from statloom.operators.graph.adjacency import Adjacency
from statloom.operators.graph.blocks import Update
from statloom.scratch import discard
from statloom.session import bind_to_session

DAMPING = 0.85
CHECKPOINT_INTERVAL = 8


def pagerank(
    graph: Adjacency,
    initial_ranks: DataFrame | None = None,
    damping: float = DAMPING,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute PageRank with uniform restart, returning ``vertex, degree, pagerank``.

    Scores sum to 1, and each has a relative error of at most ``tolerance``.

    A random walk on an undirected graph has real eigenvalues, which allows Chebyshev acceleration. This
    takes about a third as many steps as plain power iteration. A warm start from ``initial_ranks``
    (``vertex, pagerank`` covering every vertex, on any scale) can reduce that further.

    Each step averages the degree-normalised scores, so their maximum change bounds the absolute error.
    Dividing that bound by the minimum degree-normalised score bounds the relative error.
    """
    state = graph.degrees.withColumn("score", lit(1.0))
    if not graph.n_vertices:
        return state.withColumnRenamed("score", "pagerank")
    if initial_ranks is not None:
        state = graph.degrees.join(initial_ranks.select("vertex", "pagerank"), "vertex")
        state = state.withColumn(
            "score", col("pagerank") / state.agg(avg("pagerank")).first()[0]
        )
    blocks, weight = graph.blocks(), 1.0
    initial_values = state.withColumnRenamed("score", "value")
    state = blocks.start(
        initial_values, lambda degree, _, score: (score / degree, [score, score], [])
    )

    n_steps = CHECKPOINT_INTERVAL if initial_ranks is None else 1
    decay_rate = (1 - math.sqrt(1 - damping**2)) / damping
    while True:
        previous_state = state
        for remaining in reversed(range(n_steps)):
            state = blocks.step(
                state, _build_update_step(damping, weight, keeps_plain=not remaining)
            )
            weight = 1 / (1 - damping**2 * (2 if weight == 1 else weight) / 4)
        state, metrics = graph.advance(
            state, change="max(figures[0])", least="min(figures[1])"
        )
        discard(previous_state)
        error = metrics["change"] * damping / (1 - damping)
        max_error = tolerance * metrics["least"]
        if error <= max_error:
            scores = bind_to_session(blocks.finish(state), graph.spark)
            discard(state)
            return scores.select(
                "vertex", "degree", (col("value") / graph.n_vertices).alias("pagerank")
            )
        steps_left = (
            math.ceil(math.log(max_error / error, decay_rate))
            if max_error > 0
            else CHECKPOINT_INTERVAL
        )
        n_steps = min(steps_left, CHECKPOINT_INTERVAL)


def _build_update_step(damping: float, weight: float, keeps_plain: bool) -> Update:
    """Build a Chebyshev-accelerated power iteration step for scores with mean 1.

    ``weight`` extrapolates from the scores two steps back. If ``keeps_plain`` is set, the unaccelerated
    scores are also kept in the state.
    """

    def update(
        degree: np.ndarray, state: list[np.ndarray], inflow: np.ndarray
    ) -> tuple:
        current, previous = state[:2]
        power_score = 1 - damping + damping * inflow
        score = weight * power_score + (1 - weight) * previous
        metrics = [
            (abs(power_score - current) / degree).max(),
            (power_score / degree).min(),
        ]
        return (
            score / degree,
            [score, current, power_score] if keeps_plain else [score, current],
            metrics,
        )

    return update
