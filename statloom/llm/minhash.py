"""MinHash fingerprints (Broder 1997) and near-duplicate detection with LSH banding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, sequence, zip_with

from statloom.llm.arrays import RaggedArray, mix_hash64, iter_text_slices
from statloom.llm.linking import duplicate_groups
from statloom.llm.postings import (
    Postings,
    find_shared_postings,
    with_document_frequency,
)
from statloom.llm.shingles import iter_shingle_sets, shingle_sets

VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """MinHash over ``width``-word shingles, using ``permutations`` seeded hash functions ``a * x + b`` modulo 2^32."""

    width: int = 5
    permutations: int = 128
    seed: int = 0

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's minimum shingle hash under each permutation, packed as four bytes each.

        Identical texts have identical fingerprints. Null, empty and blank texts have all bits set.
        """

        @arrow_udf("binary")
        def minhash(column: pa.Array) -> pa.Array:
            chunks = [
                self.minima(shingle_sets(texts, self.width))
                for _, texts in iter_text_slices(column)
            ]
            return RaggedArray(
                np.concatenate(chunks).ravel(),
                np.arange(len(column) + 1) * self.permutations,
            ).to_binary()

        return minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""
        positions = sequence(
            lit(1), lit(self.permutations * VALUE_BYTES), lit(VALUE_BYTES)
        )

        def count_matches(left_hashes: Column, right_hashes: Column) -> Column:
            size = lit(VALUE_BYTES)
            return F.size(
                F.filter(
                    positions,
                    lambda pos: left_hashes.substr(pos, size)
                    == right_hashes.substr(pos, size),
                )
            )

        return zip_with(array(left), array(right), count_matches)[0] / self.permutations

    def minima(self, sets: RaggedArray) -> np.ndarray:
        """Return a matrix of minimum hashes with one row per set and one column per permutation."""
        coefficients = mix_hash64(
            np.arange(2 * self.permutations) + (self.seed << 32)
        ).astype(np.uint32)
        shingle_hashes = sets.values.astype(np.uint32)
        nonempty_rows = np.flatnonzero(sets.sizes)
        min_hashes = np.full(
            (len(sets.sizes), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        permuted = np.empty_like(shingle_hashes)
        start_offsets = sets.offsets[nonempty_rows]
        for column, (multiplier, increment) in enumerate(coefficients.reshape(-1, 2)):
            np.multiply(shingle_hashes, multiplier | 1, out=permuted)
            permuted += increment
            min_hashes[nonempty_rows, column] = np.minimum.reduceat(
                permuted, start_offsets
            )
        return min_hashes


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = 0.8,
    band_rows: int = 5,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each near-duplicate group with its minimum ID.

    Documents that match on a band of ``band_rows`` values are linked if their exact Jaccard similarity
    meets the threshold. With the defaults, a pair at 0.8 has a 1 in 20,000 chance of sharing no band.
    Texts without words are never linked. Rows with a null ``doc_id`` are dropped, and rows with the
    same ID are deduplicated, keeping the text that sorts last.
    """
    band_count = minhash.permutations // band_rows

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for doc_ids, sets in iter_shingle_sets(batches, minhash.width):
            min_hashes = minhash.minima(sets)[sets.sizes > 0, : band_count * band_rows]
            positional_hashes = mix_hash64(
                min_hashes | np.arange(band_count * band_rows) << 32
            )
            band_keys = positional_hashes.reshape(-1, band_rows).sum(axis=1)
            yield Postings(
                band_keys,
                np.repeat(doc_ids[sets.sizes > 0], band_count),
                np.zeros(len(band_keys), np.int32),
            )

    def find_shared_bands(
        texts: DataFrame, doc_count: int, _shingle_count: int
    ) -> DataFrame:
        return with_document_frequency(
            find_shared_postings(texts, generate_postings, doc_count * band_count)
        )

    return duplicate_groups(docs, minhash.width, threshold, find_shared_bands)
