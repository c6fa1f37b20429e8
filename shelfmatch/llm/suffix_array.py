"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes, those smaller than their successors, are sorted directly. The remaining L-type
suffixes are larger than their successors, so their order can be induced: a left-to-right scan of the
first-byte buckets always visits the successor before the suffix itself has to be placed.
"""

import numpy as np

from shelfmatch.llm.arrays import lengths_to_offsets, ranges, find_run_boundaries

WORD_BYTES = 8


def read_uint64_words(text: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a big-endian uint64 at each position of the zero-padded text, so numeric order matches byte order."""
    padded = np.concatenate([text, np.zeros(padding + WORD_BYTES, np.uint8)])
    return np.ndarray(len(text) + padding, ">u8", padded, strides=1).astype(np.uint64)


def _radix_sort_suffixes(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes a few bytes per pass, re-sorting only those that are still tied."""
    tied = np.arange(len(suffixes))
    keys = words[suffixes]
    bytes_compared = WORD_BYTES
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        if bytes_compared >= depth:
            break
        group_sizes = np.diff(find_run_boundaries(keys[order]))
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        # The next sort key packs the tie group id with as many following bytes as fit in a 64-bit word.
        step = (64 - (len(group_sizes) + 1).bit_length()) // 8
        group_ids = np.repeat(np.arange(len(group_sizes), dtype=np.uint64), group_sizes)
        keys = (group_ids << 8 * step) | (
            words[suffixes[tied] + bytes_compared] >> 8 * (WORD_BYTES - step)
        )
        bytes_compared += step
    return suffixes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all positions of ``text``, sorted by the first ``depth`` bytes of their suffixes."""
    if len(text) == 0:
        return np.empty(0, np.int64)
    # All suffixes in a run of identical bytes have the same type, found by comparing the run with the next one.
    boundaries = find_run_boundaries(text)
    run_lengths = np.diff(boundaries)
    run_bytes = text[boundaries[:-1]]
    is_s_type = np.append(run_bytes[:-1] < run_bytes[1:], False)
    s_suffixes = _radix_sort_suffixes(
        read_uint64_words(text, depth),
        np.flatnonzero(np.repeat(is_s_type, run_lengths)),
        depth,
    )
    bucket_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))

    preceding_l_counts = np.zeros(len(text) + 1, np.int32)
    preceding_l_counts[boundaries[1:]] = run_lengths * ~is_s_type
    successor_queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    successor_queues[text[-1]].append(np.array([len(text)]))
    buckets = []
    for byte in range(256):
        bucket = s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        if successor_queues[byte]:
            # Among L-type suffixes that start with a run of this byte, shorter runs sort first.
            successors = np.concatenate(successor_queues[byte])
            l_counts = preceding_l_counts[successors]
            distances = ranges(1, l_counts)
            induced = (np.repeat(successors, l_counts) - distances)[
                np.argsort(distances, kind="stable")
            ]
            bucket = np.concatenate([induced, bucket])
        if len(bucket):
            buckets.append(bucket)
            _induce_predecessors(
                text, bucket[preceding_l_counts[bucket] > 0], successor_queues
            )
    return np.concatenate(buckets)


def _induce_predecessors(
    text: np.ndarray, successors: np.ndarray, successor_queues: list[list[np.ndarray]]
) -> None:
    """Append each sorted suffix to the queue for its preceding byte, preserving order."""
    preceding_bytes = text[successors - 1]
    order = np.argsort(preceding_bytes, kind="stable")
    successors = successors[order]
    preceding_bytes = preceding_bytes[order]
    boundaries = find_run_boundaries(preceding_bytes).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        successor_queues[preceding_bytes[start]].append(successors[start:end])


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``limit``; 0 for the first."""
    words = read_uint64_words(text, limit)
    lcp = np.zeros(len(suffixes), np.int64)
    tied = np.arange(1, len(suffixes))
    for offset in range(0, limit, WORD_BYTES):
        diff_bits = (
            words[suffixes[tied] + offset] ^ words[suffixes[tied - 1] + offset]
        ).byteswap()
        lcp[tied] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        ).astype(np.int64)
        tied = tied[diff_bits == 0]
    return np.minimum(
        np.minimum(lcp, limit), len(text) - np.maximum(suffixes, np.roll(suffixes, 1))
    )
