"""Shared helpers for corpus operators: materialization, document keys and streaming group iteration."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json, xxhash64

from statloom.llm.arrays import run_start_mask
from statloom.operators.skew import broadcast_if_small
from statloom.scratch import materialize, scratch_scope
from statloom.session import bind_to_session, clone_session

# Each row holds a full document, so default-sized batches would take tens of megabytes each.
BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
STEP_SETTINGS = BATCH_SETTINGS | {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a cloned session that limits batches sent to Python to a few megabytes."""
    return bind_to_session(df, clone_session(df.sparkSession, BATCH_SETTINGS))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, clean up its shuffle files and return a scan of it."""
    return materialize(df, STEP_SETTINGS)


def keeping_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as scratch_tables:
            result = store(job(*args, **kwargs))
            scratch_tables.remove(result)
        return result

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(col("doc_id"), xxhash64("text").alias("version"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. All rows with a null ID are kept."""
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = struct("*")
    versions = docs.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("order")
    )
    deduplicated = (
        versions.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", "order").alias("row"))
    )
    return (
        versions.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, dropping null IDs and deduplicating with :func:`deduplicate_by_doc_id`."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    return deduplicate_by_doc_id(texts)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by non-null numeric keys, buffering one group at a time."""
    group_batches, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        group_starts = np.flatnonzero(
            np.logical_or.reduce([run_start_mask(column) for column in key_columns])
        )
        for start, end in pairwise([*group_starts.tolist(), len(batch)]):
            key = [column[start] for column in key_columns]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, end - start))
            current_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)
