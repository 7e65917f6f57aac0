"""Exact substring deduplication across documents using suffix arrays (based on Lee et al. 2022).

A window is a substring of ``width`` bytes. Its anchor (minimizer) is the minimum hash of its slightly
shorter substrings, so equal windows have equal anchors and about ten consecutive windows share one.

1. Anchors are used only to filter and partition text: a window whose anchor appears in no other
   document cannot be a duplicate and is skipped. The remaining text is split at anchors into passages,
   and passages with the same minimum anchor, such as exact copies, are colocated in a shard.
2. Each shard's suffix array and LCP array identify the duplicate windows within that shard.
3. The remaining windows are repartitioned by anchor into a second set of shards and indexed the same
   way. When an anchor spans consecutive shards, its windows are merged using binary search.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    lit,
    make_valid_utf8,
    struct,
    zeroifnull,
)

from statloom.functions.arrow import concatenated_ranges, from_matrix
from statloom.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    RaggedArray,
    batch_by_size,
    split_intervals,
    from_binary,
    merge_intervals,
    sliding_uint64,
    run_start_mask,
    prefix_sums,
    mix_hash64,
    iter_text_slices,
)
from statloom.llm.execution import select_texts_with_id, get_shuffle_partitions, store
from statloom.llm.postings import Postings, find_shared_postings
from statloom.llm.suffix_arrays import build_lcp_array, build_suffix_array
from statloom.operators.skew import MOST_USED_KEYS
from statloom.scratch import discard

SHARD_BYTES = 1 << 17
ANCHOR_CHOICES = 19
ANCHORS_PER_PASSAGE = 32
CROWDED_ANCHOR = 8192
# Schema for equal-length spans that start at multiple offsets in a document.
COPIES = "doc_id long, starts array<long>, size long"
SPANS = "array<struct<start: long, stop: long>>"


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, with each run's shard position, input row and document byte range."""

    positions: np.ndarray
    rows: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Shard(NamedTuple):
    """Concatenated passages, with each passage's input row, document ID and offset in that document."""

    passages: RaggedArray
    rows: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    width: int

    def has_window(self) -> np.ndarray:
        """Return a mask of the positions where a full window starts."""
        ends = self.passages.offsets[1:]
        mask = np.ones(len(self.passages.values), bool)
        mask[concatenated_ranges(ends - self.width + 1, ends)] = False
        return mask

    def runs(self, mask: np.ndarray, labels: np.ndarray | None = None) -> WindowRuns:
        """Group the windows selected by ``mask`` into consecutive runs with the same label."""
        breaks = (
            run_start_mask(mask)
            if labels is None
            else run_start_mask(mask) | run_start_mask(labels)
        )
        breaks[self.passages.offsets[:-1]] = True
        bounds = np.append(np.flatnonzero(breaks), len(mask))
        positions = bounds[:-1][mask[bounds[:-1]]]
        counts = np.diff(bounds)[mask[bounds[:-1]]]
        passage_idx = np.searchsorted(self.passages.offsets, positions, "right") - 1
        starts = (
            self.starts[passage_idx] + positions - self.passages.offsets[passage_idx]
        )
        return WindowRuns(
            positions,
            self.rows[passage_idx],
            self.doc_ids[passage_idx],
            starts,
            counts + self.width - 1,
        )


class SortedWindows(NamedTuple):
    """Distinct windows in ascending order, each with the smallest ID of a document that contains it."""

    strings: np.ndarray
    earliest: np.ndarray

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's insertion index and whether it is already present, using binary search."""
        indices = np.searchsorted(self.strings, strings)
        return indices, self.strings.take(indices, mode="clip") == strings

    def merge(self, other: "SortedWindows") -> "SortedWindows":
        """Return the union of these windows and ``other``, which holds windows from later documents."""
        indices, found = self.find(other.strings)
        return SortedWindows(
            *(
                np.insert(left, indices[~found], right[~found])
                for left, right in zip(self, other)
            )
        )


class WindowIndex:
    """Index of a shard's windows in suffix order, with equal windows grouped together."""

    def __init__(self, shard: Shard):
        data = shard.passages.values
        suffix_array = build_suffix_array(data, shard.width)
        prefix_ids = np.cumsum(
            build_lcp_array(data, suffix_array, shard.width) < shard.width
        )
        window_indices = np.flatnonzero(shard.has_window()[suffix_array])
        is_first = run_start_mask(prefix_ids[window_indices])
        self.shard = shard
        self.positions = suffix_array[window_indices]
        self.groups = np.cumsum(is_first) - 1
        self.passage = shard.passages.owners[self.positions]
        self.earliest = np.minimum.reduceat(
            shard.doc_ids[self.passage], np.flatnonzero(is_first)
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the shard positions whose window also appears in an earlier document."""
        is_duplicate = np.zeros(len(self.shard.passages.values), bool)
        is_duplicate[self.positions] = (
            self.shard.doc_ids[self.passage] > self.earliest[self.groups]
        )
        return is_duplicate

    def windows(self, passage_mask: np.ndarray) -> tuple[np.ndarray, SortedWindows]:
        """Return the group IDs and distinct windows of the selected passages."""
        indices = np.flatnonzero(passage_mask[self.passage])
        indices = indices[run_start_mask(self.groups[indices])]
        width = self.shard.width
        strings = self.shard.passages.values[
            self.positions[indices, None] + np.arange(width)
        ].view(f"S{width}")
        return self.groups[indices], SortedWindows(
            strings.ravel(), self.earliest[self.groups[indices]]
        )

    def continue_from(
        self, previous: SortedWindows, passage_mask: np.ndarray
    ) -> SortedWindows:
        """Update ``earliest`` for selected windows seen in previous shards, and return the merged windows."""
        groups, current = self.windows(passage_mask)
        indices, found = previous.find(current.strings)
        self.earliest[groups[found]] = previous.earliest[indices[found]]
        return previous.merge(current)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every ``width``-byte UTF-8 substring that also appears in a document with a smaller ID.

    Returns ``doc_id, n_bytes, spans, kept, text``. ``spans`` lists the merged removed ranges (``start``,
    exclusive ``stop``), ``kept`` holds the remaining bytes, and ``text`` decodes them, using U+FFFD for
    truncated characters. Matches are computed on the original input and never cross document boundaries.
    Repetition within a document is allowed. Nothing is removed from null, empty or short texts. Rows with
    a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated to the maximum text.
    """
    texts = select_texts_with_id(docs).selectExpr("doc_id", "binary(text) AS bytes")
    anchors = store(_find_shared_anchors(texts, width))
    shard_results = store(_search_within_shards(texts, anchors, width))
    cross_shard_matches = _search_across_shards(
        shard_results.filter("bytes IS NOT NULL"), width
    )
    matches = cross_shard_matches.unionByName(
        shard_results.filter("bytes IS NULL").select(cross_shard_matches.columns)
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct("starts", "size")).alias("copies")
    )
    spans = store(
        matches_by_doc.select("doc_id", _merge_spans("copies").alias("spans"))
    )
    discard(anchors, shard_results)

    gaps_expr = """zip_with(array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(bytes))),
                       (start, stop) -> string(substring(bytes, int(start) + 1, int(stop - start))))"""
    deduplicated = texts.join(spans, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, bytes, binary(array_join({gaps_expr}, ''))) AS kept",
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Find runs of up to ``ANCHOR_CHOICES`` windows whose anchor also appears in another document.

    The ``note`` column holds each run's start offset.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in batches:
            for shard in _iter_shards(batch, width):
                anchors = _compute_anchors(shard)
                runs = shard.runs(shard.has_window(), anchors)
                run_idx, starts, _ = split_intervals(
                    runs.starts, runs.starts + runs.sizes - width + 1, ANCHOR_CHOICES
                )
                yield Postings(
                    mix_hash64(anchors[runs.positions[run_idx]]),
                    runs.doc_ids[run_idx],
                    starts,
                )

    total_bytes = texts.agg(zeroifnull(F.sum(F.length("bytes")))).first()[0]
    return find_shared_postings(
        texts.withColumn("start", lit(0)),
        build_postings,
        2 * total_bytes / (min(ANCHOR_CHOICES, width) + 1),
    )


def _search_within_shards(
    texts: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    """Return within-shard duplicate spans (with null ``bytes``) and the remaining passages with their ``key``.

    The key is the anchor. To reduce skew, windows with a hot anchor are keyed by their own hash instead.
    """
    hot_candidates = anchors.filter(
        col("sharers").isNull() | (col("sharers") > CROWDED_ANCHOR)
    )
    key_counts = (
        hot_candidates.groupBy("key").count().filter(col("count") > CROWDED_ANCHOR)
    )
    hot_keys = (
        store(key_counts.orderBy(desc("count")).limit(MOST_USED_KEYS))
        .toArrow()["key"]
        .to_numpy()
    )
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(
        np.sort(np.append(hot_keys, 0))
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _iter_shards(batch, width):
                is_duplicate = WindowIndex(shard).repeats()
                runs = shard.runs(is_duplicate)
                spans = {
                    "doc_id": runs.doc_ids,
                    "starts": from_matrix(runs.starts[:, None]),
                    "size": runs.sizes,
                }
                nulls = pa.nulls(len(runs.sizes))
                yield pa.record_batch(
                    spans
                    | {"key": nulls.cast(pa.int64()), "bytes": nulls.cast(pa.binary())}
                )
                yield from _build_keyed_passages(
                    shard, shard.has_window() & ~is_duplicate, hot_keys_bc.value
                )

    # Correctness does not depend on shard assignment, so copies of a hot passage can be split across tasks.
    passages = _extract_shared_passages(texts, anchors, width).hint("rebalance", "home")
    return passages.sortWithinPartitions("home", "doc_id", "start").mapInArrow(
        find_duplicates, f"{COPIES}, key long, bytes binary"
    )


def _extract_shared_passages(
    texts: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    """Extract passages that cover every window with a shared anchor.

    Returns ``doc_id, start, home, bytes``, where the partition key ``home`` is the passage's minimum anchor.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in iter_text_slices(batch["bytes"]):
                yield extract_from_slice(batch[rows], data)

    def extract_from_slice(batch: pa.RecordBatch, data: RaggedArray) -> pa.RecordBatch:
        rows = batch["marks"].value_parent_indices().to_numpy()
        packed_anchors = batch["marks"].flatten().to_numpy()
        positions, keys = np.divmod(
            np.sort(packed_anchors + (data.offsets[rows] << 32)), 1 << 32
        )
        after_gap = run_start_mask(rows) | (
            np.diff(positions, prepend=0) > ANCHOR_CHOICES
        )
        first_runs = np.flatnonzero(
            after_gap | (keys % ANCHORS_PER_PASSAGE == 0) & run_start_mask(keys)
        )
        # A run of windows ends where the next one starts. Before a gap, assume the maximum run length.
        run_ends = np.where(
            np.roll(after_gap, -1), positions + ANCHOR_CHOICES, np.roll(positions, -1)
        )
        starts = positions[first_runs]
        rows = rows[first_runs]
        ends = np.minimum(
            np.maximum.reduceat(run_ends, first_runs) + width - 1,
            data.offsets[rows + 1],
        )
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts - data.offsets[rows],
        }
        passages = RaggedArray(
            data.values[concatenated_ranges(starts, ends)], prefix_sums(ends - starts)
        )
        return pa.record_batch(
            columns
            | {
                "home": np.minimum.reduceat(keys, first_runs),
                "bytes": passages.to_binary(),
            }
        )

    doc_anchors = anchors.groupBy("doc_id").agg(
        expr("collect_list(shiftleft(bigint(note), 32) | key >>> 44) AS marks")
    )
    return texts.join(doc_anchors, "doc_id").mapInArrow(
        extract_passages, "doc_id long, start long, home long, bytes binary"
    )


def _build_keyed_passages(
    shard: Shard, mask: np.ndarray, crowded: np.ndarray
) -> list[pa.RecordBatch]:
    """Group the selected windows into passages by key, with one row per distinct passage in each document."""
    data = shard.passages.values
    keys = mix_hash64(_compute_anchors(shard)).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(keys))
    is_hot_run = (
        crowded.take(np.searchsorted(crowded, keys[run_starts]), mode="clip")
        == keys[run_starts]
    )
    is_hot_window = np.repeat(is_hot_run, np.diff(run_starts, append=len(keys)))
    if is_hot_window.any():
        keys = np.where(
            is_hot_window, _rolling_hashes(data, shard.width).view(np.int64), keys
        )
    runs = shard.runs(mask, keys)
    passages = RaggedArray(
        data[concatenated_ranges(runs.positions, runs.positions + runs.sizes)],
        prefix_sums(runs.sizes),
    )
    group_cols = {
        "doc_id": runs.doc_ids,
        "size": runs.sizes,
        "key": keys[runs.positions],
        "bytes": passages.to_binary(),
    }
    grouped = pa.table(group_cols | {"start": runs.starts}).group_by(
        list(group_cols), use_threads=False
    )
    deduplicated = grouped.aggregate([("start", "list")]).rename_columns(
        {"start_list": "starts"}
    )
    return deduplicated.select(
        ["doc_id", "starts", "size", "key", "bytes"]
    ).to_batches()


def _search_across_shards(passages: DataFrame, width: int) -> DataFrame:
    """Return duplicate spans across shards in the ``COPIES`` schema. Equal windows must have equal keys."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, seen_windows = None, None
        for batch in map(_filter_shared_keys, batches):
            for shard in _iter_shards(batch, width):
                index = WindowIndex(shard)
                keys = batch["key"].to_numpy()[shard.rows]
                if keys[0] == last_key:
                    seen_windows = index.continue_from(seen_windows, keys == last_key)
                if keys[-1] != last_key:
                    last_key = keys[-1]
                    seen_windows = index.windows(keys == keys[-1])[1]
                runs = shard.runs(index.repeats())
                base_starts = batch["starts"].take(runs.rows)
                shifted = (
                    base_starts.flatten().to_numpy()
                    + runs.starts[base_starts.value_parent_indices().to_numpy()]
                )
                starts = pa.ListArray.from_arrays(base_starts.offsets, shifted)
                yield pa.record_batch(
                    {"doc_id": runs.doc_ids, "starts": starts, "size": runs.sizes}
                )

    partitioned = passages.drop("size").repartition(
        get_shuffle_partitions(passages.sparkSession), "key"
    )
    sorted_passages = partitioned.sortWithinPartitions("key", "doc_id", "starts")
    return sorted_passages.withColumn("start", lit(0)).mapInArrow(
        find_duplicates, COPIES
    )


def _filter_shared_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep passages whose key appears in multiple documents or may continue in an adjacent batch.

    The batch must be sorted by key and document ID.
    """
    doc_ids = batch["doc_id"].to_numpy()
    group_starts = np.flatnonzero(run_start_mask(batch["key"].to_numpy()))
    counts = np.diff(group_starts, append=len(batch))
    is_shared = doc_ids[group_starts] != doc_ids[group_starts + counts - 1]
    is_shared[[0, -1]] = True
    return batch.filter(np.repeat(is_shared, counts))


def _iter_shards(batch: pa.RecordBatch, width: int) -> Iterator[Shard]:
    """Yield shards that cover each window of a ``doc_id, start, bytes`` batch exactly once.

    Long passages are split into overlapping chunks.
    """
    texts = from_binary(batch["bytes"])
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    rows, chunk_starts, ends = split_intervals(
        np.zeros(len(batch), np.int64), texts.sizes - width + 1, SHARD_BYTES
    )
    sizes = ends - chunk_starts + width - 1
    positions = texts.offsets[rows] + chunk_starts
    starts = starts[rows] + chunk_starts
    for chunks in batch_by_size(sizes, SHARD_BYTES):
        data = texts.values[
            concatenated_ranges(positions[chunks], positions[chunks] + sizes[chunks])
        ]
        yield Shard(
            RaggedArray(data, prefix_sums(sizes[chunks])),
            rows[chunks],
            doc_ids[rows[chunks]],
            starts[chunks],
            width,
        )


def _compute_anchors(shard: Shard) -> np.ndarray:
    """Compute the anchor (minimum substring hash) of the window at each position."""
    n_substrings = min(ANCHOR_CHOICES, shard.width)
    covered = 1
    min_hashes = _rolling_hashes(shard.passages.values, shard.width - n_substrings + 1)
    while covered < n_substrings:
        step = min(covered, n_substrings - covered)
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position. Only valid where that many bytes remain."""
    prefix_len = min(8, length)
    hashes = (sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[prefix_len]) * GOLDEN
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        hashes ^= hashes >> 29
        hashes[:-step] = hashes[:-step] * GOLDEN + hashes[step:]
        prefix_len += step
    return hashes


def _merge_spans(col_name: str) -> Column:
    """Merge an array of ``starts, size`` structs into sorted, maximal spans."""

    @arrow_udf(SPANS)
    def merge_spans(span_lists: pa.Array) -> pa.Array:
        start_lists, sizes = span_lists.flatten().flatten()
        span_idx = start_lists.value_parent_indices().to_numpy()
        starts = start_lists.flatten().to_numpy()
        parent_rows = span_lists.value_parent_indices().to_numpy()[span_idx]
        rows, *bounds = merge_intervals(
            parent_rows, starts, starts + sizes.to_numpy()[span_idx]
        )
        offsets = np.searchsorted(rows, np.arange(len(span_lists) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
        )

    return merge_spans(col_name)
