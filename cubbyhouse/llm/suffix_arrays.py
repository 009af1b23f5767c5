"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np

from cubbyhouse.llm.batches import sliding_uint64

# Two ranks and a position must fit in one 64-bit sort key.
POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << POSITION_BITS) - 1
# Kasai's algorithm restarts at this interval so that it can be vectorized across segments (lanes) of the text.
LANE_SIZE = 48


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in byte order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by as many leading bytes as fit in a key. Each pass then sorts only the
    groups that still have ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the
    depth. A rank is the start position of its group, so the ranks of fully sorted suffixes never change.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    keys, depth = _pack_prefixes(np.frombuffer(data, np.uint8))
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    positions = suffixes = np.arange(size)
    while len(positions):
        keys = keys << POSITION_BITS | suffixes
        keys.sort()
        keys, suffixes = keys >> POSITION_BITS, keys & MAX_SHARD_BYTES
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_ranks = np.maximum.accumulate(positions * is_group_start[:-1]) + 1
        suffix_array[positions], ranks[suffixes] = suffixes, group_ranks
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << POSITION_BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: bytes, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor, capped at ``max_length``.

    Uses Kasai's algorithm: in text order, the LCP decreases by at most one from one suffix to the next,
    so each comparison resumes from there. Bytes are compared eight at a time.
    """
    size = len(data)
    uint64_windows = sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // LANE_SIZE), np.int64)
    for step in range(min(LANE_SIZE, size)):
        starts = np.arange(step, size, LANE_SIZE)
        prev_starts = predecessors[step::LANE_SIZE]
        limits = np.minimum(max_length, size - np.maximum(starts, prev_starts))
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        active_lanes = np.flatnonzero(lane_lcp < limits)
        while len(active_lanes):
            matched = lane_lcp[active_lanes]
            diff_bits = (
                uint64_windows[starts[active_lanes] + matched]
                ^ uint64_windows[prev_starts[active_lanes] + matched]
            )
            matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[active_lanes] = matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched < limits[active_lanes])
            ]
        lcp[step::LANE_SIZE] = lane_lcp = np.minimum(lane_lcp, limits)
    return lcp[suffix_array]


def merge_sorted_runs(sorted_runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge record arrays, each sorted and unique by ``window``, summing ``copies`` for matching keys.

    Runs of similar size are merged first, so each record takes part in about log2(runs) merges.
    """
    stack: list[np.ndarray] = []
    for run in sorted_runs:
        while stack and len(stack[-1]) <= 2 * len(run):
            run = _merge_two_runs(stack.pop(), run)
        stack.append(run)
    return reduce(_merge_two_runs, reversed(stack))


def _merge_two_runs(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the shorter run into the longer one, locating each record by binary search."""
    shorter, longer = sorted((one, other), key=len)
    positions = np.searchsorted(longer["window"], shorter["window"])
    is_match = (
        longer["window"][np.minimum(positions, len(longer) - 1)] == shorter["window"]
    )
    longer = longer.copy()
    longer["copies"][positions[is_match]] += shorter["copies"][is_match]
    return np.insert(longer, positions[~is_match], shorter[~is_match])


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Bit-pack each suffix's leading bytes, remapped to a dense alphabet. Return the keys and the prefix length."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    depth = 2 * POSITION_BITS // symbol_bits
    symbols = np.append(alphabet.take(data), np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, depth
