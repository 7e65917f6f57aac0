"""Exact Jaccard similarity join on shingle sets using PartEnum signatures (Arasu, Ganti and Kaushik 2006).

Sets are assigned to bands by size. Similar sets fall in the same or adjacent bands, so each set gets
signatures for its own band and the one below. Within a band, a similar pair differs by a bounded number
of shingles. The shingle domain is partitioned into groups, and each group into ``PARTS`` parts. A signature
hashes a set's shingles in all but ``OMITTED`` parts of one group, so two sets with at most ``OMITTED``
differences in a group share a signature.

Using more groups than this guarantee requires makes similar sets share several signatures. Each set can
then prune its most frequent signatures, which come from boilerplate, without missing any similar pair.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from statloom.functions.arrow import concatenated_ranges
from statloom.llm.arrays import RaggedArray, prefix_sums, mix_hash64
from statloom.llm.linking import duplicate_groups, exact_ratio
from statloom.llm.postings import (
    Postings,
    find_shared_postings,
    with_document_frequency,
)
from statloom.llm.shingles import iter_shingle_sets

PARTS, OMITTED = 3, 1
SUBSETS = list(combinations(range(PARTS), PARTS - OMITTED))
SPARE_GROUP_RATIO = 0.4
MAX_SET_SIZE = 1 << 31


class SizeBands(NamedTuple):
    """Per-band parameters: maximum set size, number of groups, and number of signatures a set can prune."""

    largest: np.ndarray
    groups: np.ndarray
    spare: np.ndarray


def jaccard_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each connected component by its minimum id.

    Two documents are linked if and only if the Jaccard similarity of their ``width``-word shingle sets is
    at least ``threshold``. Null, empty and blank texts have no shingles and are never linked. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text.
    """
    bands = build_size_bands(exact_ratio(threshold))

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for doc_ids, shingle_sets in iter_shingle_sets(batches, width):
            yield from generate_signatures(doc_ids, shingle_sets, bands)

    def find_rare_signatures(
        texts: DataFrame, n_docs: int, n_shingles: int
    ) -> DataFrame:
        estimated_postings = (
            2
            * len(SUBSETS)
            * (n_docs + n_shingles * (bands.groups[-1] / bands.largest[-1]))
        )
        postings = with_document_frequency(
            find_shared_postings(texts, generate_postings, estimated_postings)
        )
        frequency_window = Window.partitionBy("doc_id", "note").orderBy(
            desc("sharers"), "key"
        )
        ranked = postings.repartition("doc_id").withColumn(
            "place", row_number().over(frequency_window)
        )
        return ranked.filter("place > note DIV 2")

    return duplicate_groups(docs, width, threshold, find_rare_signatures)


def build_size_bands(threshold: Fraction) -> SizeBands:
    """Build size bands such that two sets meeting the similarity threshold are at most one band apart."""
    max_sizes = [math.floor(1 / threshold)]
    while max_sizes[-1] < MAX_SET_SIZE:
        max_sizes.append(
            math.floor((max_sizes[-1] + 1) / min(threshold, Fraction(19, 20)))
        )
    # The union size is at most the size of the smaller set divided by the similarity.
    max_differences = np.array(
        [math.floor(size * (1 - threshold) / threshold) for size in max_sizes]
    )
    group_counts = np.ceil(
        (max_differences + 1) * (1 + SPARE_GROUP_RATIO) / (OMITTED + 1)
    ).astype(np.int64)
    # A group with d differences yields at least OMITTED + 1 - d shared signatures. One per pair must survive pruning.
    return SizeBands(
        np.array(max_sizes),
        group_counts,
        group_counts * (OMITTED + 1) - max_differences - 1,
    )


def generate_signatures(
    doc_ids: np.ndarray, shingle_sets: RaggedArray, bands: SizeBands
) -> Iterator[Postings]:
    """Yield signature postings for each set's own band, then for the band below.

    Each posting's ``note`` is twice the number of signatures the set can prune in that band, plus 1 for the lower band.
    """
    own_band = np.searchsorted(bands.largest, shingle_sets.sizes)
    set_indices = shingle_sets.owners
    high_bits = shingle_sets.values >> 32
    for band_offset in (0, 1):
        band = np.maximum(own_band - band_offset, 0)
        group_counts = np.where(shingle_sets.sizes > 0, bands.groups[band], 0)
        part_offsets = prefix_sums(group_counts * PARTS)
        part_indices = (
            high_bits * (group_counts * PARTS).view(np.uint64)[set_indices] >> 32
        ).view(np.int64)
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes, part_offsets[set_indices] + part_indices, shingle_sets.values
        )

        doc_indices = np.repeat(np.arange(len(doc_ids)), group_counts)
        seeds = (
            band[doc_indices] << 40
            | concatenated_ranges(np.zeros_like(group_counts), group_counts)
        ) * len(SUBSETS)
        has_band = own_band[doc_indices] >= band_offset
        doc_indices = doc_indices[has_band]
        for subset_index, subset in enumerate(SUBSETS):
            keys = sum(
                (part_hashes[part::PARTS] for part in subset),
                mix_hash64(seeds + subset_index),
            )
            yield Postings(
                keys[has_band],
                doc_ids[doc_indices],
                (2 * bands.spare[band] + band_offset)[doc_indices],
            )
