"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the SparkSession, the previous stage's output and the table directory. Every stage
except the last preserves its input columns. All stages handle nulls, duplicate rows and empty
input.
"""

from pyspark.sql import DataFrame, SparkSession

from statloom.llm.decontamination import drop_contaminated, find_contamination
from statloom.llm.execution import with_small_batches, store
from statloom.llm.linking import keep_group_representatives
from statloom.llm.mixing import (
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    word_count,
)
from statloom.llm.partenum import jaccard_groups
from statloom.llm.queries import QUALITY_THRESHOLD, quality_model, token_checksums
from statloom.scratch import discard, scratch_path
from statloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string."""
    return with_small_batches(
        quality_model(docs, sf_dir).keep_good(docs, QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Rows with no words or a null ID are retained."""
    return keep_group_representatives(
        docs, jaccard_groups(docs, width=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, including rows with a null ID."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match cyclic source weights of 1, 2 and 3. Drop rows with no words."""
    return with_small_batches(
        apply_mix_plan(plan_mix(docs, assign_cyclic_weights(docs), word_count("text")))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token IDs and return its location and checksum. Null text yields only the end token."""
    return token_checksums(docs, folder or scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Token files persist after the session only if a new ``folder`` is given."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs, previous_docs = store(stage(spark, docs, sf_dir)), docs
        discard(previous_docs)
    return write_stage(spark, docs, sf_dir, folder)
