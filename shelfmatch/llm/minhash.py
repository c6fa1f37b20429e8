"""Shingling, MinHash signatures (Broder, 1997) and exact intersection sizes of shingle sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfmatch.llm.arrays import (
    lengths_to_offsets,
    ranges,
    find_run_boundaries,
    hash_integers,
)
from shelfmatch.llm.words import is_single_large_text, split_words, iter_word_chunks

SIGNATURE_LENGTH = 128
TOKEN_TYPE = np.dtype("<u4")

# Shingles found in more than _FEW_HOLDERS sets are counted by matrix multiplication, in batches of _COLUMNS_AT_ONCE.
_FEW_HOLDERS = 16
_COLUMNS_AT_ONCE = 2048

_SHINGLES_AT_ONCE = 2**22


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    return np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )[encoded.indices.to_numpy()]


def _deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
    shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def _build_shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, shingle_words: int
) -> list[np.ndarray]:
    sizes = np.maximum(counts - shingle_words + 1, counts > 0)
    offsets = lengths_to_offsets(counts)
    starts = ranges(offsets[:-1], sizes)
    ends = np.repeat(offsets[1:], sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(shingle_words):
        shingles = hash_integers(
            shingles + hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    return [
        _deduplicate_shingles(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]


def _chunked_shingle_sets(text: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return one shingle set per chunk of a long text. Chunks overlap so that no shingle is lost at a boundary."""
    hashes, sets = np.empty(0, np.uint64), []
    for words in iter_word_chunks(text, lower=True):
        hashes = np.concatenate([hashes, _hash_words(words)])
        if len(hashes) >= shingle_words:
            sets += _build_shingle_sets(hashes, np.array([len(hashes)]), shingle_words)
            hashes = hashes[len(hashes) - shingle_words + 1 :]
    return sets or _build_shingle_sets(hashes, np.array([len(hashes)]), shingle_words)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text shorter than ``shingle_words`` yields a single shingle, and a text with no words yields an empty set.
    """
    if is_single_large_text(texts):
        return [
            _deduplicate_shingles(
                np.concatenate(_chunked_shingle_sets(texts, shingle_words))
            )
        ]
    words, offsets = split_words(texts, lower=True)
    return _build_shingle_sets(_hash_words(words), np.diff(offsets), shingle_words)


def signatures(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return one MinHash signature per set: its minimum under each of ``SIGNATURE_LENGTH`` permutations.

    Empty sets get an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets).astype(TOKEN_TYPE)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        hash_integers(np.arange(SIGNATURE_LENGTH), seed).astype(TOKEN_TYPE) | 1
    )
    minhashes = np.zeros((len(sets), SIGNATURE_LENGTH), TOKEN_TYPE)
    minhashes[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
    )
    return minhashes


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.diff(find_run_boundaries(shingles[order]))
    is_frequent = counts > _FEW_HOLDERS
    shared_counts = np.zeros((len(sizes), len(sizes)), np.int64)

    remaining_in_run = np.repeat(counts * ~is_frequent, counts) - ranges(1, counts)
    positions = np.flatnonzero(remaining_in_run > 0)
    for distance in range(1, _FEW_HOLDERS):
        positions = positions[remaining_in_run[positions] >= distance]
        np.add.at(
            shared_counts.ravel(),
            set_ids[positions] * len(sizes) + set_ids[positions + distance],
            1,
        )

    set_ids = set_ids[np.repeat(is_frequent, counts)]
    counts = counts[is_frequent]
    offsets = lengths_to_offsets(counts)
    for start in range(0, len(counts), _COLUMNS_AT_ONCE):
        batch = counts[start : start + _COLUMNS_AT_ONCE]
        incidence = np.zeros((len(sizes), len(batch)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch)]],
            np.repeat(np.arange(len(batch)), batch),
        ] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    return np.triu(shared_counts, 1)


def compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sorted sets as a strictly upper triangular matrix.

    Very large inputs are partitioned by hash range and processed one partition at a time.
    """
    num_parts = len(shingles) // _SHINGLES_AT_ONCE + 1
    if num_parts == 1:
        return _count_shared_shingles(shingles, sizes)
    bounds = np.arange(1, num_parts, dtype=np.uint64) * (2**64 // num_parts)
    splits = [
        np.split(s, np.searchsorted(s, bounds))
        for s in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    ]
    return sum(
        _count_shared_shingles(np.concatenate(part), np.array([len(s) for s in part]))
        for part in zip(*splits)
    )
