"""Corpus queries over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from statloom.llm.credentials import (
    BASE_KINDS,
    group_credentials_by_document,
    find_credentials,
)
from statloom.llm.decontamination import find_contamination
from statloom.llm.execution import store
from statloom.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from statloom.llm.partenum import jaccard_groups
from statloom.llm.quality import QualityModel, fit_quality_model
from statloom.llm.repeats import remove_repeats
from statloom.llm.templates import extract_main_text
from statloom.llm.token_files import read_token_files, write_token_files
from statloom.scratch import scratch_path
from statloom.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    return plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes), "size").selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "document.source",
        "copies",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected credentials as ``kind:start:end`` spans, with counts by kind and verdict."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return group_credentials_by_document(docs, find_credentials(docs)).select(
        "doc_id",
        *(
            size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by("kind", *BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        *(
            size(filter_by("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset and checksum."""
    return token_checksums(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    )


def token_checksums(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory and read ``doc_id, start, n_tokens, ids_crc32`` back from them."""
    write_token_files(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
    )
    tokenized_docs = read_token_files(docs.sparkSession, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, holding out a deterministic 20% of the documents."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id and containment score."""
    leaks = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select("doc_id", "item_id", "containment")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from an earlier document, and hash the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), width=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
