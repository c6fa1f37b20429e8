"""Find maximal pairs within a bounded distance using the LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).

A *maximal pair* is two occurrences of a string that differ in both the preceding and the following symbol.
Suffixes with a common prefix form an interval of the suffix array. Two suffixes from different children of that
interval differ in the following symbol, and two from different *left classes* differ in the preceding symbol.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np

from shelfmatch.llm.arrays import find_run_boundaries

_COMPARISON_BATCH_SIZE = 2**20

# An interval's sorted positions, keyed by the preceding symbol.
PositionsByClass = dict[int, list[int]]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(order))
    rank = np.empty_like(order)
    step = 1
    while len(tied):
        boundaries = find_run_boundaries(keys)
        sizes = np.diff(boundaries)
        rank[order[tied]] = np.repeat(tied[boundaries[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        suffixes = order[tied]
        keys = rank[suffixes] * len(order) + rank[suffixes + step]
        key_order = np.argsort(keys)
        order[tied], keys, step = suffixes[key_order], keys[key_order], 2 * step
    return order


def compute_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    Only neighbors from different left classes are compared. For any other pair, the match ends at the same position
    as that of the two suffixes starting one symbol earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    class_changes = np.flatnonzero(np.diff(symbols[suffix_array - 1]))
    curr = suffix_array[class_changes + 1]
    prev = suffix_array[class_changes]
    match_len = 0
    match_ends = np.arange(len(suffix_array))
    while len(curr):
        offsets = match_len + np.arange(
            max(min(match_len, _COMPARISON_BATCH_SIZE // len(curr)), 1)
        )
        equal = symbols.take(curr[:, None] + offsets, mode="clip") == symbols.take(
            prev[:, None] + offsets, mode="clip"
        )
        still_matching = equal.all(axis=1)
        match_ends[curr] += np.where(still_matching, len(offsets), equal.argmin(axis=1))
        curr = curr[still_matching]
        prev = prev[still_matching]
        match_len = match_len + len(offsets)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _nearest_pairs(
    smaller: PositionsByClass,
    larger: PositionsByClass,
    left: Sequence[int],
    max_dist: int,
) -> Iterator[tuple[int, int]]:
    """Pair each position in ``smaller`` with its predecessor and successor in every other left class of ``larger``."""
    for left_class, positions in smaller.items():
        for pos in positions:
            nearby = (
                larger
                if len(larger) <= 2 * max_dist
                else set(left[max(pos - max_dist, 0) : pos + max_dist + 1])
            )
            for candidates in (
                larger[symbol]
                for symbol in nearby
                if symbol != left_class and symbol in larger
            ):
                idx = bisect_left(candidates, pos)
                for neighbor in candidates[max(idx - 1, 0) : idx + 1]:
                    if abs(neighbor - pos) <= max_dist:
                        yield min(pos, neighbor), abs(neighbor - pos)


def _traverse_lcp_intervals(
    suffixes: Sequence[int], lcp: Sequence[int], left: Sequence[int], overlap: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse one top-level LCP interval bottom-up. ``lcp[i]`` is the LCP length of suffixes i and i + 1.

    Merges are small-to-large, so each position moves a logarithmic number of times.
    Position lists are created lazily: an open interval whose only child so far is a single suffix has none.
    """
    depth_stack: list[int] = []
    start_stack: list[int] = []
    positions_stack: list[PositionsByClass | None] = []

    def get_positions(
        by_class: PositionsByClass | None, first: int
    ) -> PositionsByClass:
        return by_class or {left[suffixes[first]]: [suffixes[first]]}

    for last in range(len(suffixes)):
        child, first, next_depth = (
            None,
            last,
            lcp[last] if last + 1 < len(suffixes) else 0,
        )
        while depth_stack and depth_stack[-1] >= next_depth:
            depth = depth_stack.pop()
            interval_start = start_stack.pop()
            smaller = get_positions(child, first)
            larger = get_positions(positions_stack.pop(), interval_start)
            if last + 1 - first > first - interval_start:
                smaller, larger = larger, smaller
            for start, distance in _nearest_pairs(
                smaller, larger, left, depth // overlap
            ):
                yield start, distance, depth
            for symbol, positions in smaller.items():
                for pos in positions:
                    insort(larger.setdefault(symbol, []), pos)
            child, first = larger, interval_start
        depth_stack.append(next_depth)
        start_stack.append(first)
        positions_stack.append(child)


def find_overlapping_pairs(
    symbols: np.ndarray, min_match: int, overlap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``start, distance, match`` for maximal pairs with ``match >= max(min_match, overlap * distance)``.

    Every such pair with no third occurrence in between is reported, along with some of the others.
    The last symbol must be unique.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = compute_lcp_array(symbols, suffix_array)
    left = np.roll(symbols, 1)
    boundaries = np.append(np.flatnonzero(lcp < min_match), len(suffix_array))
    # Skip top-level intervals with a single left class, since they contain no maximal pairs.
    class_changes = np.flatnonzero(
        (np.diff(left[suffix_array]) != 0) & (lcp[1:] >= min_match)
    )
    mixed_intervals = np.unique(np.searchsorted(boundaries, class_changes, "right"))
    for start, end in zip(
        boundaries[mixed_intervals - 1].tolist(), boundaries[mixed_intervals].tolist()
    ):
        yield from _traverse_lcp_intervals(
            suffix_array.data[start:end], lcp.data[start + 1 : end], left.data, overlap
        )
