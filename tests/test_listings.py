"""Test entity resolution jobs whose expected results cannot be expressed in SQL."""

from collections import defaultdict

import pytest

from statloom.plans import listings
from tests.brute_force import jaccard, words


def test_match_catalogues_with_different_schemas_and_overlapping_ids(spark, tmp_path):
    files = {
        "left": 'id,title,maker\n1,"Desk lamp, red",Acme\n2,Garden hose,\n3,Kettle,Acme\n',
        "right": "maker,id,name\nACME,2,red desk lamp\n,1,Hose\n,3,Water boiler\n",
        "truth": "left,right\n1,2\n1,2\n3,3\n3,404\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    paths = [str(tmp_path / name) for name in files]
    metrics_df = listings.match_catalogues(
        spark,
        *paths,
        ["title", "maker"],
        ["name", "maker"],
        0.5,
        "id",
        str(tmp_path / "out")
    )
    assert metrics_df.first() == (9, 2, 2, 1, 0.5, 0.5, 0.5)


def test_pair_reduction(run, table):
    rows = table("listings")
    inverted_index = defaultdict(set)
    token_sets = [words(*texts) for texts in zip(rows["title"], rows["manufacturer"])]
    for i, tokens in enumerate(token_sets):
        for token in tokens:
            inverted_index[token].add(i)
    shop_a, shop_b = (set(rows.index[rows["shop"] == shop]) for shop in "ab")
    n_cross_shop = n_total = 0
    similar_pairs = []
    for i, tokens in enumerate(token_sets):
        candidates = set().union(*map(inverted_index.get, tokens)) - {i}
        n_cross_shop = n_cross_shop + (i in shop_a) * len(candidates & shop_b)
        n_total = n_total + len(candidates) / 2
        similar_pairs += [
            {i, j}
            for j in candidates
            if j > i and jaccard(tokens, token_sets[j]) >= 0.5
        ]
    actual = run(listings.listing_pair_reduction)
    assert actual["all_pairs"].tolist() == [
        len(shop_a) * len(shop_b),
        len(rows) * (len(rows) - 1) // 2,
    ]
    assert actual["candidate_pairs"].tolist() == pytest.approx(
        [n_cross_shop, n_total], rel=0.02
    )
    assert actual["similar_pairs"].tolist() == [
        sum(len(p & shop_a) == 1 for p in similar_pairs),
        len(similar_pairs),
    ]


def test_active_learning_queries_fifteen_labels_and_scores_matches_higher(run, table):
    pairs = run(listings.listing_active_learning).sort_values(
        ["jaccard", "id1", "id2"], ascending=[False, True, True]
    )
    true_pairs = {
        frozenset(p)
        for p in table("listings")
        .explode("same_as")[["listing_id", "same_as"]]
        .to_numpy()
    }
    pairs = pairs.assign(
        is_true=[frozenset(p) in true_pairs for p in zip(pairs["id1"], pairs["id2"])]
    )
    queried_pairs = pairs.dropna()
    assert sorted(queried_pairs["asked_round"]) == [0] * 10 + [1, 2, 3, 4, 5]
    assert pairs["asked_round"].iloc[list(range(-5, 5))].eq(0).all()
    assert (queried_pairs["asked_label"] == queried_pairs["is_true"]).all()
    non_match_mean, match_mean = pairs.groupby("is_true")["probability"].mean()
    assert match_mean > non_match_mean
