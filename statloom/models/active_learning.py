"""Active learning: train a pair classifier from a few labels using uncertainty sampling."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, struct

from statloom.functions.numeric import seeded_hash
from statloom.models.linear import fit_logistic_locally
from statloom.sources.tables import small_table

PAIR_KEYS = ["id1", "id2"]


def run_active_learning(
    pool: DataFrame,
    ask: Callable[[Row], int],
    n_initial_per_side: int = 5,
    n_queries: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Classify a materialized pool of pairs ``id1, id2, jaccard, features`` using labels from the oracle ``ask``.

    The most and least similar pairs are labelled first (``asked_round`` 0). Each later round scans the pool
    once and queries the pair whose probability is closest to 0.5 under a logistic regression fitted on all
    labels so far. Adds ``asked_round``, ``asked_label`` and ``probability``.
    """
    labelled_pairs: dict[tuple, tuple[int, int, list[float]]] = {}

    def query_label(pair: Row, round_number: int) -> None:
        if (pair["id1"], pair["id2"]) not in labelled_pairs:
            labelled_pairs[pair["id1"], pair["id2"]] = (
                round_number,
                ask(pair),
                pair["features"],
            )

    def fit_and_predict() -> Column:
        labels = np.array(
            [label for _, label, _ in labelled_pairs.values()], dtype=float
        )
        model = fit_logistic_locally(
            np.array([features for *_, features in labelled_pairs.values()]), labels
        )
        return model.probability() if model else lit(float(labels.max(initial=0)))

    most_similar = pool.orderBy(desc("jaccard"), *PAIR_KEYS).limit(n_initial_per_side)
    least_similar = pool.orderBy("jaccard", *map(desc, PAIR_KEYS)).limit(
        n_initial_per_side
    )
    for pair in most_similar.collect() + least_similar.collect():
        query_label(pair, 0)
    for round_number in range(1, n_queries + 1):
        is_labelled = struct(*PAIR_KEYS).isin(
            [
                struct(lit(id1).alias("id1"), lit(id2).alias("id2"))
                for id1, id2 in labelled_pairs
            ]
        )
        margin = F.abs(fit_and_predict() - 0.5)
        for pair in (
            pool.filter(~is_labelled)
            .orderBy(margin, seeded_hash(seed, *PAIR_KEYS))
            .take(1)
        ):
            query_label(pair, round_number)

    id_type = pool.schema["id1"].dataType.simpleString()
    label_rows = [
        (*pair, round_number, label)
        for pair, (round_number, label, _) in labelled_pairs.items()
    ]
    labels_df = small_table(
        pool.sparkSession,
        label_rows,
        f"id1 {id_type}, id2 {id_type}, asked_round int, asked_label int",
    )
    return pool.join(labels_df, PAIR_KEYS, "left").withColumn(
        "probability", fit_and_predict()
    )
