"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re

import pytest

from statloom.llm import decontamination, queries, queries_sql
from statloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[i:] for i in range(5))))


def test_finds_all_leaks_and_drops_only_contaminated_documents(frame, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 15_000)
    items = [
        (length, prose(f"item {length}", length))
        for length in (5, 6, 9, 14, 19, 20, 36, 68, 300)
    ]
    texts = [
        f"{prose(i, 30)} {replace_random_words(item, i, 0.012 * i)}\n{prose(-i, 9)}"
        for _, item in items
        for i in range(8)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        items[0][1],
        items[3][1].upper().replace(" ", ", "),
        f"{prose('long', 100_000)} {items[2][1]}",
    ]
    texts.append(" ".join(items[3][1].split()[:12]))
    rows = [
        *enumerate(texts),
        (None, items[1][1]),
        (0, "a clean text under the same id"),
    ]
    items += [(1, None), (2, "two words"), (None, items[0][1])]
    overlaps = [
        (row, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for row, doc_shingles in [(row, shingles(row[1])) for row in rows]
        for item_id, item in items
        if (item_shingles := shingles(item))
    ]
    leaks = [(row, item_id, score) for row, item_id, score in overlaps if score >= 0.8]
    assert any(score == 0.8 for *_, score in leaks) and any(
        0.7 < score < 0.8 for *_, score in overlaps
    )

    docs = with_conflicting_columns(frame(rows * 2, DOCUMENTS_SCHEMA))
    matches = find_contamination(
        docs, with_conflicting_columns(frame(items * 2, ITEMS_SCHEMA))
    )
    assert_same_rows(
        matches.drop("version"),
        [(row[0], item_id, score) for row, item_id, score in leaks],
    )
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        list(set(rows) - {row for row, *_ in leaks}) * 2,
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, prose(1, 9))]), ([(1, prose(1, 9))], [])]
)
def test_empty_input_returns_no_leaks(frame, docs, items):
    assert (
        find_contamination(
            frame(docs, DOCUMENTS_SCHEMA), frame(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, data_dir), queries_sql.BENCHMARK_LEAKS, data_dir
    )
