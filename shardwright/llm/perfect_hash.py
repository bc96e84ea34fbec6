"""Minimal perfect hashing using hash-and-displace: map ``n`` keys to slots 0 to ``n - 1``.

Keys are hashed into small buckets, each with a pilot value. A non-negative pilot seeds the hash
that assigns the bucket's keys to slots. A negative pilot marks a single-key bucket and is the
bitwise complement of that key's slot.
"""

from __future__ import annotations

import numpy as np

from shardwright.llm.words import mix

PILOT_DTYPE = np.dtype("<i4")


def get_pilot_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix(hashes) % get_pilot_count(n_keys)).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot given its bucket's pilot. Unknown hashes get an arbitrary slot."""
    seeded_slots = mix(hashes.view(np.uint64) ^ mix(pilots.astype(np.int64))) % n_keys
    return np.where(pilots < 0, ~pilots, seeded_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit ``hashes`` to distinct slots, largest buckets first."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(hashes, n_keys)
    order = np.argsort(buckets)
    hashes, buckets = hashes[order], buckets[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(get_pilot_count(n_keys), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)

    for size in range(sizes.max(initial=0), 1, -1):
        bucket_hashes = hashes[sizes == size].reshape(-1, size)
        pending = buckets[sizes == size][::size]
        while len(pending):
            slots = compute_slots(bucket_hashes, pilots[pending, None], n_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_occurrence & is_free[slots]).all(axis=1)
            is_free[slots[is_placed]] = False
            bucket_hashes = bucket_hashes[~is_placed]
            pending = pending[~is_placed]
            pilots[pending] += 1
    pilots[buckets[sizes == 1]] = ~np.flatnonzero(is_free)
    return pilots
