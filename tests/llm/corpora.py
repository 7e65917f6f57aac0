"""Small synthetic test corpora and reference implementations of several operators."""

import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ONE",
    "two words",
    "é ü 漢字 🙂 \x00 end",
    "a b c d e f g",
    "ha " * 400,
]
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "count",
    "score",
    "words",
    "document",
    "copies",
    "bytes",
    "start",
    "host",
    "a.b",
]


def prose(seed, length):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(length))


def replace_random_words(text, seed, probability):
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(10**6)}" if rng.random() < probability else word
        for word in text.split()
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_groups(rows, width, threshold):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and Fraction(
            overlap, len(left_set) + len(right_set) - overlap
        ) >= Fraction(str(threshold)):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def build_duplicate_corpus():
    """Build a corpus of edge cases, near-threshold clusters, a transitive chain, boilerplate and a very long pair."""
    texts = EDGE_CASE_TEXTS * 2
    for cluster_id, length in enumerate([6, 9, 14, 25, 60, 200, 900]):
        base = prose(cluster_id, length)
        texts += [
            base,
            base.upper(),
            base + " more",
            *(replace_random_words(base, i, 0.004 * i) for i in range(12)),
        ]
    chain = prose("chain", 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        f"{prose('footer', 40)} {prose(f'own {n_words}', n_words)}"
        for n_words in range(1, 30)
    ]
    texts += [
        prose("long", 120_000),
        replace_random_words(prose("long", 120_000), 0, 0.005),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts) - 1) + [2**63 - 1]
    return list(zip(ids, texts))
