"""Test PartEnum and MinHash against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import linking, queries, queries_sql
from statloom.llm.arrays import RaggedArray
from statloom.llm.minhash import MinHash, near_duplicates
from statloom.llm.partenum import jaccard_groups, generate_signatures, build_size_bands
from statloom.operators import skew
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    build_duplicate_corpus,
    replace_random_words,
    brute_force_groups,
    prose,
    shingle_set,
    with_conflicting_columns,
)

parametrize_dedup_methods = pytest.mark.parametrize(
    "find", [jaccard_groups, near_duplicates]
)


@parametrize_dedup_methods
def test_groups_match_brute_force(frame, find):
    rows = build_duplicate_corpus()
    docs = with_conflicting_columns(
        frame(
            [*rows, *rows[:30], (None, rows[40][1]), (rows[40][0], None)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert_same_rows(find(docs), brute_force_groups(rows, 5, 0.8))


@parametrize_dedup_methods
def test_empty_input_returns_no_groups(frame, find):
    assert find(frame([], DOCUMENTS_SCHEMA)).collect() == []


def test_large_cluster_preserves_links_across_blocks(frame, monkeypatch, many_tasks):
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "FEW_USES", 20)
    variants = [
        replace_random_words(prose("base", 150), seed, 0.03) for seed in range(90)
    ]
    rows = list(
        enumerate(
            variants
            + [
                replace_random_words(text, f"twin {i}", 0.018)
                for i, text in enumerate(variants)
            ]
        )
    )
    expected = brute_force_groups(rows, 4, 0.85)
    assert 20 < len({group for *_, group in expected}) < 160
    assert_same_rows(jaccard_groups(frame(rows, DOCUMENTS_SCHEMA), 4, 0.85), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["1/2", "4/5", "17/20", "99/100", "1"]),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(
    overlap, split, threshold, seed
):
    threshold = Fraction(threshold)
    n_union = int(overlap / threshold)
    values = np.random.default_rng(seed).integers(0, 2**64, n_union, np.uint64)
    n_left_only = int((n_union - overlap) * split)
    sets = RaggedArray(
        np.append(values[: n_left_only + overlap], values[n_left_only:]),
        np.array([0, n_left_only + overlap, n_union + overlap]),
    )
    keys, ids, tags = map(
        np.concatenate,
        zip(*generate_signatures(np.arange(2), sets, build_size_bands(threshold))),
    )
    tags, counts = np.unique(
        tags[(ids == 0) & np.isin(keys, keys[ids == 1])], return_counts=True
    )
    assert (counts > tags // 2).any()


def test_keeps_one_row_per_group_and_preserves_columns(frame):
    rows = [(3, "a b"), (3, "a b"), (5, "A B"), (None, "a b"), (7, None), (8, None)]
    docs = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    groups = frame([(3, 3), (5, 3), (7, 7), (8, 8)], "doc_id long, component_id long")
    deduplicated = linking.keep_group_representatives(docs, groups)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(3, "a b"), (None, "a b"), (7, None), (8, None)],
    )


def test_minhash_estimates_full_text_jaccard_similarity(frame):
    base, minhash = prose("base", 40_000), MinHash()
    pairs = [
        (base, replace_random_words(base, 1, probability))
        for probability in (0, 0.01, 0.05, 0.2, 1)
    ]
    pairs.append((base, base[: len(base) // 2] + prose("other", 20_000)))
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    estimates = [
        row[0]
        for row in frame([*pairs, (None, ""), (None, "x")], "a string, b string")
        .select(similarity)
        .collect()
    ]
    sets = [(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    assert estimates == pytest.approx(
        [*(len(a & b) / len(a | b) for a, b in sets), 1, 0], abs=0.11
    )
    assert estimates[0] == 1 and estimates[4] == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.similar_documents(spark, data_dir),
        queries_sql.SIMILAR_DOCUMENTS,
        data_dir,
    )
