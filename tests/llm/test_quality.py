"""Tests for the quality classifier on held-out rows. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from statloom.llm import queries
from statloom.llm.boosting import Booster
from statloom.llm.quality import fit_quality_model
from statloom.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_booster_learns_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4)).astype("f4")
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(float)
    model = Booster(trees=30).fit(features[:3000], labels[:3000])
    assert np.mean(model.probabilities(features[3000:]).round() == labels[3000:]) > 0.97

    def traverse(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return traverse(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            model.base + sum(traverse(tree, row) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000), "a.\nb\na.", "a"]
    batch_stats = compute_text_statistics(pa.array(texts))
    per_text_stats = np.vstack(
        [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert batch_stats == pytest.approx(per_text_stats) and not batch_stats[:2].any()


def test_filters_low_quality_documents_and_scores_edge_cases(frame):
    texts = [
        prose(i, 50) if i % 4 else prose(i, 50).replace(" ", "### ") for i in range(300)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (5000, 1),
    ]
    docs = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    model = fit_quality_model(
        docs, with_conflicting_columns(frame(labels, LABELS_SCHEMA)), max_examples=120
    )
    filtered_docs = model.keep_good(docs, 0.3)
    assert filtered_docs.columns == docs.columns
    regular_doc_ids = {
        row.doc_id for row in filtered_docs.collect() if row.text not in EDGE_CASE_TEXTS
    }
    assert regular_doc_ids == {None, *(i for i in range(300) if i % 4)}
    scores = dict(docs.select("text", model.score("text")).collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_score_defaults_to_half_without_training_data(frame):
    model = fit_quality_model(frame([], DOCUMENTS_SCHEMA), frame([], LABELS_SCHEMA))
    assert (
        frame([(1, "a")], DOCUMENTS_SCHEMA).select(model.score("text")).first()[0]
        == 0.5
    )
    assert model.keep_good(frame([], DOCUMENTS_SCHEMA), 0.3).collect() == []


def test_per_class_recall_on_held_out_documents(run, table):
    held_out = run(queries.quality_scores).query("held_out").merge(table("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.8
