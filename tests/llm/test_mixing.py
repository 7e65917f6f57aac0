"""Test budget fitting against exhaustive search, and data mixing against hand-computed targets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    apply_mix_plan,
    plan_mix,
    word_count,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_fit_budget_minimizes_absolute_error(histogram, fraction):
    lengths, counts = map(np.array, zip(*histogram.items()))
    budget = int(lengths @ counts * fraction)
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and ((0 <= selected) & (selected <= counts)).all()
    )


def test_large_budget_is_met_exactly_with_proportional_sampling():
    lengths = np.arange(1, 3000)
    counts = 10**9 // np.arange(1, 3000)
    budget = int(lengths @ counts * 0.37)
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget and selected / counts == pytest.approx(
        0.37, abs=0.001
    )


def test_word_count_splits_on_ascii_whitespace(frame):
    texts = [*EDGE_CASE_TEXTS, "w " * 500_000]
    counts = (
        frame([(text,) for text in texts], "text string")
        .select(word_count("text"))
        .collect()
    )
    assert [count for (count,) in counts] == [
        len((text or "").encode().split()) for text in texts
    ]


def test_mix_meets_source_targets_and_redistributes_excess(frame, many_tasks):
    rows = [(i, "B" if i % 2 else "a", "w " * (1 + i // 2 % 4)) for i in range(400)]
    rows += [
        (400, "é", "w " * 10),
        (401, None, "w " * 10),
        (401, None, "w " * 10),
        (None, None, "w " * 20),
        (9, "z", None),
    ]
    docs = with_conflicting_columns(frame(rows, SCHEMA))
    weights = assign_cyclic_weights(docs)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}

    plan = plan_mix(docs, weights, word_count("text"))
    allocations = plan.select(
        "document.doc_id", "document.source", "size", "target", "copies"
    )
    plan_rows = allocations.collect()
    words_by_source = Counter()
    for row in plan_rows:
        words_by_source[row.source] += row.size * row.copies
    assert dict(words_by_source) == {"B": 300, "a": 600, "z": 0, "é": 30, None: 120}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        dict(words_by_source)
    )
    assert len(plan_rows) == len(rows) and max(row.copies for row in plan_rows) == 3

    mixed = apply_mix_plan(plan_mix(docs.repartition(3), weights, word_count("text")))
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )


def test_source_without_weight_gets_zero_copies(frame):
    docs = frame(
        [(1, "a", 5), (2, "b", 5), (3, "a", None)], "doc_id long, source string, n int"
    )
    plan = plan_mix(
        docs, frame([("a", 1.0), ("c", 9.0)], "source string, weight double"), "n"
    )
    assert_same_rows(plan.select("document.doc_id", "copies"), [(1, 2), (2, 0), (3, 0)])


def test_empty_input_returns_empty_plan(frame):
    docs = frame([], SCHEMA)
    assert (
        plan_mix(docs, assign_cyclic_weights(docs), word_count("text")).collect() == []
    )
