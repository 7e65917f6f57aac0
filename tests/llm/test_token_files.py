"""Test token ID round trips, and compare the encoder with the reference tokenizer on full texts."""

import io
import os
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statloom.llm.arrays import RaggedArray, from_binary
from statloom.llm.files import written
from statloom.llm.planes import PlaneLayout, PlaneReader, write_planes
from statloom.llm.token_files import read_token_files, write_token_files
from statloom.llm.tokenizing import TextEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!#-1éß漢🙂",
    "  ",
    "the",
    "'s",
    "...",
    "<|endoftext|>",
]


@cache
def encoder(path):
    return TextEncoder(Tokenizer.from_file(path).to_str())


def reference_token_ids(path, text):
    return encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(path, texts):
    ids = encoder(path).encode(from_binary(pa.array(texts)))
    actual = [row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])]
    assert actual == [reference_token_ids(path, text) for text in texts]


@pytest.mark.parametrize("layout", [PlaneLayout(100, 3, 8), PlaneLayout(77, 17, 1)])
def test_reads_arbitrary_token_ranges(layout):
    ids = np.random.default_rng(0).integers(0, 1 << 17, 1000, np.uint32)
    file = io.BytesIO()
    batches = [([4, None], ids[:350], [0, 1, 350]), ([9], ids[350:], [0, 650])]
    write_planes(
        file,
        [
            (pa.array(doc_ids), RaggedArray(tokens, np.array(offsets)))
            for doc_ids, tokens, offsets in batches
        ],
        layout,
    )
    reader = PlaneReader(file)
    assert reader.documents.tolist() == [(4, True, 1), (0, False, 349), (9, True, 650)]
    for start, stop in [(0, 1000), (99, 101), (100, 200), (5, 5), (990, 2000)]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        PlaneReader(io.BytesIO(file.getvalue()[:-3]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_corpus_round_trips_in_doc_id_order(spark, frame, tmp_path, plane_bits):
    rows = [
        (3 * i - 20, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(40), range(40))]
        )
    ]
    rows += [(500, "b"), (500, "b"), (500, "c"), (None, "no id")]
    output_dir = f"{tmp_path}/token files"
    docs = with_conflicting_columns(frame(rows[::-1], DOCUMENTS_SCHEMA))
    assert (
        write_token_files(
            docs, output_dir, BYTE_TOKENIZER_PATH, chunk_ids=1000, plane_bits=plane_bits
        ).count()
        > 1
    )
    ids = [[*reference_token_ids(BYTE_TOKENIZER_PATH, text), 0] for _, text in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens)
        for (doc_id, _), offset, tokens in zip(rows, offsets, ids)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, BYTE_TOKENIZER_PATH)


def test_empty_input_writes_no_files(spark, frame, tmp_path):
    assert (
        write_token_files(
            frame([], DOCUMENTS_SCHEMA), str(tmp_path), BYTE_TOKENIZER_PATH
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(InterruptedError), written(f"{tmp_path.as_uri()}/part") as sink:
        sink.write(b"half")
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []
