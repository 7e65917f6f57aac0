"""Texts as NumPy arrays inside tasks: ragged arrays, words, hashes and intervals."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from statloom.functions.arrow import concatenated_ranges

# So much text is worked on at once, which keeps the temporary arrays in the processor's cache.
SLICE_BYTES = 1 << 19
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Rows of different lengths; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each row's total of one weight per value."""
        return np.diff(prefix_sums(weights)[self.offsets])

    def to_binary(self) -> pa.Array:
        """The bytes of each row as an Arrow column."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sum before each value, then that of all. Sums of hashes wrap around."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> RaggedArray:
    """A string or binary column as rows of ``dtype`` values; a null is an empty row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if column.null_count:
        column = column.fill_null(pa.scalar("", column.type))
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in runs whose sizes add up to ``limit`` at most; a larger item is a run alone."""
    totals, first = prefix_sums(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1, int(np.searchsorted(totals, totals[first] + limit, "right")) - 1
        )
        yield slice(first, last)
        first = last


def iter_text_slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, RaggedArray]]:
    """A column of texts as runs of whole rows of about ``limit`` bytes, each with its place in the column."""
    data, offsets = from_binary(column)
    for rows in batch_by_size(np.diff(offsets), limit):
        bounds = offsets[rows.start : rows.stop + 1]
        yield rows, RaggedArray(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_texts(
    texts: RaggedArray, separators: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Where each text's non-empty parts between the marked bytes start, and where they end."""
    inside = ~separators
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= separators[:-1]
    closes[:-1] &= separators[1:]
    filled = texts.sizes > 0
    firsts = texts.offsets[:-1][filled]
    lasts = texts.offsets[1:][filled] - 1
    opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
    starts = np.flatnonzero(opens)
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(closes) + 1,
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every bit of the result depends on all bits."""
    mixed = values.view(np.uint64) + GOLDEN
    for shift, multiplier in ((30, MIX_FIRST), (27, MIX_SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, and from the end, as little-endian numbers padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix_hash64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    span, first, last = split_intervals(starts[long] + 8, ends[long], 8)
    tails = mix_hash64(
        blocks[first] & LOW_BYTE_MASKS[last - first]
        ^ mix_hash64(first - starts[long][span])
    )
    np.add.at(hashes, long[span], tails)
    return mix_hash64(hashes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def split_intervals(
    starts: np.ndarray, ends: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals in parts no longer than ``limit``: each part's interval, start and end. Empty ones have none."""
    counts = np.maximum(ends - starts + limit - 1, 0) // limit
    interval = np.repeat(np.arange(len(starts)), counts)
    firsts = (
        starts[interval] + concatenated_ranges(np.zeros_like(counts), counts) * limit
    )
    return interval, firsts, np.minimum(firsts + limit, ends[interval])


def merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's intervals, with those that touch or overlap made one: rows, starts and ends, in order."""
    opened = np.sort(rows << 32 | starts)
    closed = np.sort(rows << 32 | ends)
    is_first = np.ones(len(opened), bool)
    is_first[1:] = opened[1:] > closed[:-1]
    return (
        opened[is_first] >> 32,
        opened[is_first] & 0xFFFFFFFF,
        closed[np.roll(is_first, -1)] & 0xFFFFFFFF,
    )
