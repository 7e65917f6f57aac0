"""Cache of token ids for short text pieces, with vectorized lookups."""

from functools import reduce

import numpy as np

from statloom.functions.arrow import concatenated_ranges
from statloom.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    RaggedArray,
    sliding_uint64,
    prefix_sums,
    mix_hash64,
)

SLOT_BITS = 22
MAX_CACHED_PIECES = 3 << 19
# Pieces of up to 23 bytes are cached; the last byte of the key stores the piece length.
KEY_WORDS = 3


class PieceCache:
    """Array-backed hash table with two candidate slots per piece. Entry 0 is reserved for cache misses."""

    def __init__(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.count = 1
        self.keys = np.zeros((1, KEY_WORDS), np.uint64)
        self.offsets = np.zeros(2, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def is_full(self) -> bool:
        return max(self.count, self.offsets[self.count] // 8) > MAX_CACHED_PIECES

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or 0 on a cache miss."""
        slots = self._slots(keys)
        entries = self._probe(slots, keys)
        misses = np.flatnonzero(entries == 0)
        entries[misses] = self._probe(slots[misses] ^ 1, keys[:, misses])
        return entries

    def add(self, keys: np.ndarray, ids: RaggedArray) -> int:
        """Append pieces as consecutive entries and return the first index. Pieces with an all-zero key get no slot."""
        start = self.count
        n_ids = self.offsets[self.count]
        self.keys, self.ids = _grow_and_write(
            self.keys, start, keys.T
        ), _grow_and_write(self.ids, n_ids, ids.values)
        self.offsets, self.count = _grow_and_write(
            self.offsets, start, n_ids + ids.offsets
        ), start + len(ids.sizes)
        cacheable = np.flatnonzero(keys[-1])
        slots = self._slots(keys[:, cacheable])
        self.slots[slots ^ (self.slots[slots] > 0)] = start + cacheable
        return start

    def ids_of(self, entries: np.ndarray) -> RaggedArray:
        starts = self.offsets.take(entries)
        ends = self.offsets[1:].take(entries)
        return RaggedArray(
            self.ids.take(concatenated_ranges(starts, ends)), prefix_sums(ends - starts)
        )

    def _probe(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        entries = self.slots.take(slots).astype(np.int64)
        return entries * np.logical_and.reduce(
            [*map(np.equal, self.keys.take(entries, axis=0).T, keys)]
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix_hash64(reduce(lambda acc, word: acc * GOLDEN + word, keys))
            >> 64 - SLOT_BITS
        ).view(np.int64)


def piece_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each piece's bytes and length into one column of a key matrix. Oversized pieces get an all-zero key."""
    blocks = sliding_uint64(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    lengths[lengths >= 8 * KEY_WORDS] = 0
    keys = np.zeros((KEY_WORDS, len(starts)), np.uint64)
    for word in range(KEY_WORDS):
        cols = np.flatnonzero(lengths > 8 * word) if word else slice(None)
        keys[word, cols] = blocks[starts[cols] + 8 * word] & LOW_BYTE_MASKS.take(
            lengths[cols] - 8 * word, mode="clip"
        )
    keys[-1] |= lengths.view(np.uint64) << 56
    return keys


def _grow_and_write(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at index ``start`` and return the array, reallocating it if it is too small."""
    if (end := start + len(values)) > len(array):
        array, existing = (
            np.empty((2 * end, *array.shape[1:]), array.dtype),
            array[:start],
        )
        array[:start] = existing
    array[start:end] = values
    return array
