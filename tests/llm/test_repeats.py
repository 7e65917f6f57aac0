"""Test suffix arrays against a naive sort, and substring deduplication against a dictionary of all byte windows."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import postings, repeats
from statloom.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    build_duplicate_corpus,
    prose,
    with_conflicting_columns,
)
from tests.losses import losses_in_every_step


def reference_repeats(rows, width):
    first_seen, expected = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if first_seen.setdefault(data[offset : offset + width], doc_id) < doc_id:
                duplicate_mask[offset : offset + width] = b"\1" * width
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return expected


def found(docs, width):
    rows = repeats.remove_repeats(docs, width).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"ab" * 20]), min_size=1).map(
        b"".join
    ),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_reference_up_to_depth(data, depth):
    values = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(values, depth)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset : offset + depth]
    )
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(values, suffix_array, depth).tolist() == expected


def test_removes_only_windows_seen_in_earlier_documents(frame):
    rows = build_duplicate_corpus()
    docs = with_conflicting_columns(
        frame([*rows, *rows[:30], (None, rows[40][1])], DOCUMENTS_SCHEMA)
    )
    assert found(docs, 50) == reference_repeats(rows, 50)


@pytest.mark.parametrize("width, crowded", [(50, 10_000), (50, 5), (7, 20)])
def test_windows_are_merged_across_tiny_shards(frame, monkeypatch, width, crowded):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 150)
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", crowded)
    monkeypatch.setattr(postings, "POSTINGS_AT_ONCE", 40)
    monkeypatch.setattr(postings, "FAN_OUT", 4)
    common = prose("common", 20)
    texts = [
        f"{prose(i % 9, 5)} {common[: 30 + i]} {prose(i % 7, 4)}" for i in range(70)
    ]
    texts += [
        common[:49],
        common[:25],
        common[25:50],
        "\0" * 60,
        "\0" * 55 + "é",
        "漢" * 30,
        "字" + "漢" * 17,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(i * 37 % 101, text) for i, text in enumerate(texts)]
    assert found(frame(rows, DOCUMENTS_SCHEMA), width) == reference_repeats(rows, width)


def test_empty_input_returns_no_rows(frame):
    assert found(frame([], DOCUMENTS_SCHEMA), 50) == {}


def test_deduplication_is_unaffected_by_executor_loss(frame, many_tasks):
    rows = [
        (i, f"{prose(i, 30)} {prose(f'shared {i % 3}', 60)} {prose(-i, 5)}")
        for i in range(40)
    ]
    with losses_in_every_step():
        assert found(frame(rows, DOCUMENTS_SCHEMA), 50) == reference_repeats(rows, 50)
