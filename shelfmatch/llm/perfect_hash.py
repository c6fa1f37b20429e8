"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n distinct integer keys onto slots 0 to n - 1. Each key hashes to a bucket, and the bucket's
*pilot* determines the slots of its keys: a positive pilot is the seed of a second hash, and a
negative pilot is the bitwise complement of the slot for a single-key bucket.
"""

from itertools import count

import numpy as np

from shelfmatch.llm.arrays import hash_integers

PILOT_TYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def get_bucket_count(size: int) -> int:
    return size // KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    return (hash_integers(keys) % get_bucket_count(size)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray | int, size: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to the slot of some other key."""
    return np.where(
        pilots < 0,
        ~pilots,
        (hash_integers(hash_integers(keys), pilots) % size).astype(np.int64),
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map the keys to slots without collisions, placing the largest buckets first."""
    size = len(keys)
    if len(np.unique(keys)) < size:
        raise ValueError("a perfect hash function needs distinct keys")
    keys = keys[np.lexsort((keys, compute_buckets(keys, size)))]
    buckets = compute_buckets(keys, size)
    loads = np.bincount(buckets, minlength=get_bucket_count(size))
    pilots = np.zeros(len(loads), PILOT_TYPE)
    occupied = np.zeros(size, bool)
    for load in range(loads.max(), 1, -1):
        pending = np.flatnonzero(loads == load)
        bucket_keys = keys[loads[buckets] == load].reshape(-1, load)
        for pilot in count(1):
            if len(pending) == 0:
                break
            slots = compute_slots(bucket_keys, pilot, size)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            first_occurrences = np.unique(slots[candidates], return_index=True)[1]
            placed = candidates[
                np.bincount(first_occurrences // load, minlength=len(candidates))
                == load
            ]
            occupied[slots[placed]] = True
            pilots[pending[placed]] = pilot
            pending = np.delete(pending, placed)
            bucket_keys = np.delete(bucket_keys, placed, axis=0)
    pilots[loads == 1] = ~np.flatnonzero(~occupied)
    return pilots
