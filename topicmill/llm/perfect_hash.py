"""Minimal perfect hashing using hash-and-displace: n keys map to slots 0 to n - 1 without collisions.

Keys are hashed into buckets with an average size of two, and each bucket stores one pilot. A non-negative pilot
reseeds the hash of the bucket's keys; a negative pilot is the bitwise complement of the slot of its only key.
"""

import numpy as np

from topicmill.llm.batches import mix64

PILOT_TYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def hash_to_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key, used to look up its pilot."""
    return (mix64(keys) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. A key outside the original key set maps to another key's slot."""
    seeded_slots = mix64(
        keys ^ mix64(pilots.astype(np.uint64) + np.uint64(1))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, seeded_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for ``keys``, which must be unique. Large buckets are placed first, while most slots are free."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("the keys of a perfect hash function must differ")
    buckets = hash_to_buckets(keys, n_keys)
    sorted_keys = keys[np.lexsort((keys, buckets))]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    is_free = np.ones(n_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            slots = hash_to_slots(
                sorted_keys[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            is_first_occurrence = np.zeros(len(candidates) * size, bool)
            is_first_occurrence[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            placed = candidates[is_first_occurrence.reshape(-1, size).all(axis=1)]
            is_free[slots[placed]] = False
            pending = np.delete(pending, placed)
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
