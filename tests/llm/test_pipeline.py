"""Test the corpus pipeline on synthetic documents with known expected outcomes."""

from contextlib import nullcontext

import pytest

import corpus_pipeline
from statloom.llm.token_files import read_token_files
from statloom.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.losses import losses_in_every_step

SCHEMA = "doc_id long, text string, source string"
CLEAN_DOCS = [(i, prose(i, 60 + i), ("a", "b", None)[i % 3]) for i in range(90)]
LOW_QUALITY_DOCS = [
    (100 + i, prose(i, 80).replace(" ", "$$$ "), "a") for i in range(30)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, CLEAN_DOCS[80][1] + " more", "a"),
    CLEAN_DOCS[5],
]
BENCHMARK_ITEM = prose("item", 20)
CONTAMINATED_DOC = (300, f"{prose('leak', 30_000)} {BENCHMARK_ITEM}", "b")
ODD = [
    (None, prose("no id", 70), "a"),
    *((400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    frame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    frame([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    frame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("conditions", [nullcontext, losses_in_every_step])
def test_each_stage_drops_only_expected_documents(spark, frame, tables, conditions):
    docs = with_conflicting_columns(
        frame(
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *ODD],
            SCHEMA,
        )
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        with conditions():
            docs = materialize(stage(spark, docs, tables))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.filter("doc_id < 400").select("doc_id").collect()
        )
    clean_ids = list(range(90))
    assert ids_by_stage["quality"] == sorted([*clean_ids, 5, 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 300]
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        sum(i % 3 == 0 for i in ids_by_stage["mixing"])
        < 20
        < 40
        < sum(i % 3 == 2 for i in ids_by_stage["mixing"])
    )
    assert ids_by_stage["tokens"] == ids_by_stage["mixing"]


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    result = corpus_pipeline.run(spark, tables, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
