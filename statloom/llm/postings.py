"""Find the few keys, out of hundreds per document, that occur in more than one document.

A posting is a 64-bit key, a document id and a 32-bit payload (``note``). One row per posting would cost more
to shuffle than the corpus itself, so postings are shuffled as packed arrays, one row per bucket and batch.
When there are too many buckets to fill those rows, the shuffle runs in multiple passes, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from statloom.llm.arrays import RaggedArray, from_binary, run_start_mask, mix_hash64
from statloom.llm.execution import get_shuffle_partitions, iter_sorted_groups, store
from statloom.operators.skew import LookupTable

POSTINGS_AT_ONCE = 1 << 18
FAN_OUT = 4096
CROWD = 8
FIELDS = {"key": np.int64, "doc_id": np.int64, "note": np.int32, "state": np.uint8}
# When a key is hot within a batch, one posting represents it (WITNESS) and the rest are marked shared (SETTLED).
UNKNOWN, WITNESS, SETTLED = range(3)

Columns = tuple[np.ndarray, ...]


class Postings(NamedTuple):
    """Postings stored as parallel arrays. The low bits of the keys must be uniformly distributed."""

    keys: np.ndarray
    doc_ids: np.ndarray
    notes: np.ndarray


def find_shared_postings(
    rows: DataFrame,
    postings_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]],
    estimated_postings: float,
) -> DataFrame:
    """Return ``key, doc_id, note, sharers`` for postings from ``postings_fn`` whose key occurs in multiple documents.

    ``rows`` must have one row per ``doc_id``, and ``estimated_postings`` is the approximate posting count. A key
    that is hot within a batch sends only one representative to its bucket, so even a key in a third of all
    documents causes no task skew. ``sharers`` is the key's posting count, or null for hot keys.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(estimated_postings / POSTINGS_AT_ONCE / n_partitions)
    )
    spans = [
        FAN_OUT**level
        for level in reversed(range(max(1, math.ceil(math.log(n_buckets, FAN_OUT)))))
    ]
    schema = ", ".join(["bucket int", *(f"{name} binary" for name in FIELDS)])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids, payloads in _coalesce_batches(postings_fn(batches)):
            cols = (
                keys.view(np.int64),
                doc_ids,
                payloads.astype(np.int32),
                np.full(len(keys), UNKNOWN, np.uint8),
            )
            yield _pack_postings(cols, n_buckets, spans[0])

    def rebucket(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(cols, n_buckets, span)
            for cols in _coalesce_batches(map(_unpack_postings, batches))
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids, payloads, states in map(
            _unpack_postings, iter_sorted_groups(batches, "bucket")
        ):
            idx, group_ids = _group_shared_keys(keys, doc_ids, states != UNKNOWN)
            counts = pa.array(
                np.bincount(group_ids)[group_ids],
                mask=np.bincount(group_ids, states[idx])[group_ids] > 0,
            )
            yield pa.record_batch(
                {
                    "key": keys[idx],
                    "doc_id": doc_ids[idx],
                    "note": payloads[idx],
                    "sharers": counts,
                }
            )

    # Routing depends on which postings share a batch. Sorting keeps it deterministic across task retries.
    packed = rows.sortWithinPartitions("doc_id").mapInArrow(scatter, schema)
    for span in spans[1:]:
        packed = packed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *FIELDS
        )
        packed = packed.mapInArrow(partial(rebucket, span=span), schema)
    shuffled = packed.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return shuffled.mapInArrow(gather, "key long, doc_id long, note int, sharers long")


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Return the shared postings with the null ``sharers`` counts of hot keys filled in."""
    postings = store(postings)
    hot_key_counts = postings.filter("sharers IS NULL").groupBy("key").count()
    joined = LookupTable(hot_key_counts, ["key"], "count").join(postings, "left")
    return joined.withColumn("sharers", coalesce("sharers", "count")).drop("count")


def _coalesce_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    buffer, n_buffered = [], 0
    for columns in batches:
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered >= POSTINGS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_postings(columns: Columns, n_buckets: int, span: int) -> pa.RecordBatch:
    """Pack postings into one row per range of ``span`` buckets.

    ``SETTLED`` postings do not need to be co-located by key, so they are routed by document id.
    """
    keys, doc_ids, _, states = columns
    pending = np.flatnonzero(states != SETTLED)
    shared, group_ids = _group_shared_keys(
        keys[pending], doc_ids[pending], states[pending] == WITNESS
    )
    is_hot = np.bincount(group_ids)[group_ids] > CROWD
    states[pending[shared[is_hot]]] = np.where(
        run_start_mask(group_ids[is_hot]), WITNESS, SETTLED
    )
    routing_keys = keys.view(np.uint64).copy()
    resolved = np.flatnonzero(states == SETTLED)
    routing_keys[resolved] = mix_hash64(doc_ids[resolved])
    bucket_ids = (routing_keys % n_buckets // span).astype(
        np.min_scalar_type(n_buckets // span)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    packed = [
        RaggedArray(column[order], np.append(bucket_starts, len(order))).to_binary()
        for column in columns
    ]
    return pa.record_batch(
        [pa.array(bucket_ids[order[bucket_starts]], pa.int32()), *packed],
        ["bucket", *FIELDS],
    )


def _unpack_postings(rows: pa.RecordBatch | pa.Table) -> Columns:
    return tuple(
        from_binary(rows[name], dtype).values for name, dtype in FIELDS.items()
    )


def _group_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray, is_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of postings with a shared key, sorted by key, and their per-key group ids.

    A key is shared if it occurs in multiple documents or any of its postings is already flagged in ``is_hot``.
    """
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    candidates = np.flatnonzero(~(is_first & np.roll(is_first, -1)) | is_hot[order])
    order = order[candidates]
    is_first = is_first[candidates]
    group_ids = np.cumsum(is_first)
    is_shared = (
        np.bincount(
            group_ids, run_start_mask(doc_ids[order]) & ~is_first | is_hot[order]
        )[group_ids]
        > 0
    )
    return order[is_shared], group_ids[is_shared]
