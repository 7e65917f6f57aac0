"""Build depth-limited suffix arrays and longest common prefix (LCP) arrays for a single shard."""

import numpy as np

from statloom.llm.arrays import sliding_uint64, run_start_mask

# Two ranks and a position are packed into one 64-bit key because NumPy's sort is much faster than argsort.
INDEX_BITS = 21
MAX_BYTES = (1 << INDEX_BITS) - 1
INITIAL_PREFIX_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling as in Larsson and Sadakane (2007), where a suffix's rank is the first index of its
    group. Each pass sorts only the tied groups, by the rank of the suffix after the already sorted prefix.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes, not {len(data)}")
    prefix_len = min(INITIAL_PREFIX_BYTES, depth)
    indices = positions = np.arange(len(data))
    prefix_keys = (
        sliding_uint64(data)[:-1].copy().byteswap() >> 64 - 8 * prefix_len
    ).view(np.int64)
    suffix_array = np.empty_like(indices)
    ranks = np.zeros(len(data) + depth, np.int32)
    while True:
        packed_keys = np.sort(prefix_keys << INDEX_BITS | positions)
        suffix_array[indices] = positions = packed_keys & MAX_BYTES
        is_first = run_start_mask(packed_keys >> INDEX_BITS)
        if prefix_len == depth or is_first.all():
            return suffix_array
        ranks[positions] = group_ranks = np.maximum.accumulate(indices * is_first) + 1
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        indices = indices[tied]
        positions = positions[tied]
        step = min(prefix_len, depth - prefix_len)
        prefix_keys = group_ranks[tied] << INDEX_BITS | ranks[positions + step]
        prefix_len += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``depth``.

    As in Kasai et al. (2001), suffixes are processed in text order: when a suffix and its predecessor
    both advance by one byte, their LCP decreases by one. Only the ends of these runs are compared directly.
    """
    size = len(data)
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.append(size, suffix_array[:-1])
    continues_run = np.zeros(size, bool)
    continues_run[:-1] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~continues_run)
    mismatches = run_ends + _common_prefix_lengths(
        data, run_ends, previous[run_ends], depth
    )
    return np.minimum(
        np.repeat(mismatches, np.diff(run_ends, prepend=-1)) - np.arange(size), depth
    )[suffix_array]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes. Lengths are exact up to ``depth``."""
    blocks, lengths, active_pairs = (
        sliding_uint64(data).copy(),
        np.zeros_like(left),
        np.arange(len(left)),
    )
    for offset in range(0, depth, 8):
        left_blocks, right_blocks = (
            blocks.take(side[active_pairs] + offset, mode="clip")
            for side in (left, right)
        )
        diff_bits = left_blocks ^ right_blocks
        lengths[active_pairs] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        active_pairs = active_pairs[diff_bits == 0]
    return np.minimum(lengths, len(data) - np.maximum(left, right))
