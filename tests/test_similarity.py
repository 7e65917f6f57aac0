"""Test the similarity join against brute-force comparison, using token sets that cover each code path."""

import random
from itertools import combinations

import pytest

from statloom.operators import similarity
from statloom.operators.similarity import (
    BOTH,
    LEFT,
    RIGHT,
    estimate_overlapping_pairs,
    similarity_join,
)
from statloom.plans import listings
from statloom.scratch import materialize, scratch_scope
from statloom.sources.tables import read_table
from tests.brute_force import jaccard
from tests.comparing import assert_same_rows

SCHEMA = "id int, side int, tokens array<string>"


def generate_token_sets(sides):
    """Generate records with short, long, near-duplicate, duplicate and empty token sets from a small vocabulary."""
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(110)]
    sets = [
        rng.sample(vocab[:14], rng.randint(0, 6))
        + [f"rare{rng.randrange(150)}"] * (n % 2)
        for n in range(330)
    ]
    long_sets = [rng.sample(vocab, rng.randint(25, 80)) for _ in range(25)]
    sets += long_sets + [
        rng.sample(tokens, len(tokens) // 2 + i % 3)
        for i, tokens in enumerate(long_sets)
    ]
    sets += [["w0", "w1"]] * 40
    return [
        (record_id, rng.choice(sides), sorted(tokens))
        for record_id, tokens in enumerate(sets)
    ]


def all_pairs(records):
    for left, right in combinations(
        sorted(records, key=lambda record: (record[1], record[0])), 2
    ):
        if left[1] == -right[1]:
            yield left[0], right[0], jaccard(left[2], right[2])


@pytest.mark.parametrize(
    "sides, threshold",
    [([BOTH], 0.5), ([LEFT, RIGHT], 0.3), ([BOTH], 0.8), ([LEFT, RIGHT], 1.0)],
)
def test_exact_join_matches_brute_force(frame, monkeypatch, sides, threshold):
    monkeypatch.setattr(similarity, "CROWDED_TOKEN", 12)
    monkeypatch.setattr(similarity, "ROWS_PER_KEY", 7)
    records = generate_token_sets(sides)
    join = similarity_join(frame(records, SCHEMA), threshold)
    expected = [pair for pair in all_pairs(records) if pair[2] >= threshold]
    assert_same_rows(join.pairs().select("id1", "id2", "jaccard"), expected)
    assert join.count() == len(expected)


def test_approximate_join_has_high_recall_and_finds_all_duplicates(frame):
    records = generate_token_sets([LEFT, RIGHT])
    actual = set(
        similarity_join(frame(records, SCHEMA), 0.5, exact=False)
        .pairs()
        .select("id1", "id2", "jaccard")
        .collect()
    )
    expected = {pair for pair in all_pairs(records) if pair[2] >= 0.5}
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(pair[2] < 1 for pair in expected - actual)


def test_token_shared_by_all_records_yields_no_candidates(spark):
    records = spark.range(3000).selectExpr(
        "id", "0 AS side", "array('brand', concat('item', id)) AS tokens"
    )
    groups = similarity.group_by_token_set(records)
    keys = similarity.build_join_keys(
        groups,
        similarity.token_frequencies(groups).selectExpr("*", "frequency AS rank"),
        0.5,
    )
    assert similarity.filter_prefix_keys(keys, 0.5).join(keys, "key").count() <= 3000


def count_keys_and_candidates(records, exact=True):
    groups = materialize(similarity.group_by_token_set(records))
    vocab = (
        similarity.token_frequencies(groups)
        .filter("frequency > 1")
        .selectExpr("*", "frequency AS rank")
    )
    keys = materialize(similarity.build_join_keys(groups, vocab, 0.5, exact))
    return (
        keys.count(),
        similarity.find_candidate_links(
            similarity.filter_prefix_keys(keys, 0.5), keys, 0.5, None
        )
        .distinct()
        .count(),
    )


def test_long_sets_of_frequent_tokens_yield_few_candidates_and_linear_key_count(frame):
    rng = random.Random(0)
    vocab = [f"w{i}" for i in range(600)]
    _, n_candidates = count_keys_and_candidates(
        frame([(i, BOTH, sorted(rng.sample(vocab, 40))) for i in range(2000)], SCHEMA)
    )
    assert n_candidates < 2000
    n_keys, _ = count_keys_and_candidates(
        frame([(i, BOTH, sorted(rng.sample(vocab, 300))) for i in range(200)], SCHEMA)
    )
    assert n_keys < 5 * 300 * 200


def test_approximate_listing_join_is_cheaper_with_high_recall(spark, run, data_dir):
    records = listings.to_shop_records(read_table(spark, data_dir, "listings"))
    (n_exact_keys, n_exact_candidates), (n_approx_keys, n_approx_candidates) = (
        count_keys_and_candidates(records, exact) for exact in (True, False)
    )
    assert (
        n_approx_keys < 0.8 * n_exact_keys and n_approx_candidates < n_exact_candidates
    )
    approx_pairs = run(listings.listing_similarity_join_approx)
    exact_pairs = run(listings.listing_similarity_join)
    assert (
        len(approx_pairs.merge(exact_pairs))
        == len(approx_pairs)
        >= 0.9 * len(exact_pairs)
    )


def test_overlapping_pairs_are_counted_or_estimated(frame):
    records = generate_token_sets([BOTH])
    expected = sum(pair[2] > 0 for pair in all_pairs(records))
    assert estimate_overlapping_pairs(frame(records, SCHEMA)) == expected
    assert estimate_overlapping_pairs(
        frame(records, SCHEMA), sample_size=5000
    ) == pytest.approx(expected, rel=0.05)


def test_join_keys_use_numeric_group_ids_and_links_use_group_digests(frame):
    with scratch_scope() as tables:
        join = similarity_join(
            frame([(1, LEFT, ["a", "b"]), (2, RIGHT, ["a", "b", "c"])], SCHEMA), 0.5
        )
        (keys,) = (table for table in tables if "reach" in table.columns)
        assert dict(keys.dtypes)["group"] == "bigint"
        digest_by_id = dict(join.members.select("id", "group").collect())
        assert join.links.collect() == [(digest_by_id[1], digest_by_id[2], 2 / 3, 1)]


def test_overlap_estimate_joins_only_records_that_share_a_token(spark):
    records = spark.range(2000).selectExpr(
        "id", "0 AS side", "array(concat('item', greatest(id, 2))) AS tokens"
    )
    with scratch_scope() as tables:
        assert estimate_overlapping_pairs(records) == 3
        assert max(table.count() for table in tables) == 3
