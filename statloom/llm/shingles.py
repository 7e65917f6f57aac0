"""Compute the set of word shingles (n-grams) of each text as 64-bit hashes.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
the shingle width produces a single shingle of all its words. A text with no words produces none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.functions.arrow import concatenated_ranges
from statloom.llm.arrays import (
    GOLDEN,
    RaggedArray,
    hash_spans,
    is_space,
    run_start_mask,
    prefix_sums,
    mix_hash64,
    split_texts,
    iter_text_slices,
)


def word_hashes(texts: RaggedArray) -> RaggedArray:
    """Return the hashes of each text's lowercased words, in order."""
    data = texts.values
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    starts, ends = split_texts(texts, is_space(data))
    return RaggedArray(hash_spans(lowercased, starts.values, ends), starts.offsets)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's shingle hashes in order, including duplicates."""
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    starts = words.offsets[:-1] + np.arange(len(counts)) * width
    return RaggedArray(
        mix_hash64(hashes[concatenated_ranges(starts, starts + counts)]),
        prefix_sums(counts),
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    values = rows.values.copy()
    for start, end in pairwise(rows.offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[rows.offsets[:-1][rows.sizes > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return RaggedArray(
        values[distinct_indices], np.searchsorted(distinct_indices, rows.offsets)
    )


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    return distinct(shingle_hashes(word_hashes(texts), width))


def iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield document IDs and shingle sets for each slice of the ``doc_id, text`` batches."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            yield batch["doc_id"].to_numpy()[rows], shingle_sets(texts, width)


def set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, n_shingles, digest``, where ``digest`` is a 128-bit fingerprint identifying the shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in iter_shingle_sets(batches, width):
            digest_halves = np.column_stack(
                [
                    shingles.sums(shingles.values),
                    shingles.sums(mix_hash64(shingles.values)),
                ]
            )
            digests = RaggedArray(
                digest_halves.ravel(), np.arange(len(doc_ids) + 1) * 2
            ).to_binary()
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_shingles": shingles.sizes, "digest": digests}
            )

    return texts.mapInArrow(
        compute_digests, "doc_id long, n_shingles long, digest binary"
    )


def pack_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, shingles``, with each set of shingle hashes serialized as binary."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in iter_shingle_sets(batches, width):
            yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles.to_binary()})

    return texts.mapInArrow(pack_batches, "doc_id long, shingles binary")
