"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

``n`` distinct 64-bit keys are hashed into ``n`` buckets. Each bucket has a *pilot*: a value that, when hashed
with the bucket's keys, maps them to collision-free slots. A single-key bucket encodes a remaining free slot
directly as a negative pilot. A lookup reads one pilot, regardless of ``n``.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from featureloom.functions.draws import splitmix64
from featureloom.llm.batches import lengths_to_offsets


def hash_to_buckets(keys: np.ndarray, n: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the ``n`` pilots."""
    return (splitmix64(keys) % np.uint64(n)).astype(np.int64)


def hash_to_slots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys also map to an arbitrary slot."""
    displaced = splitmix64(keys ^ splitmix64(pilots.astype(np.uint64))) % np.uint64(n)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct ``keys`` one-to-one onto slots 0 to ``len(keys) - 1``."""
    n = len(keys)
    if len(np.unique(keys)) < n:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = hash_to_buckets(keys, n)
    sizes = np.bincount(buckets, minlength=n)
    keys_by_bucket = keys[np.argsort(buckets, kind="stable")]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(n, np.int32)
    occupied = np.zeros(n, bool)
    slot_owners = np.empty(n, np.int64)

    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            candidate_slots = hash_to_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                np.array([pilot]),
                n,
            )
            key_indices = np.arange(candidate_slots.size).reshape(candidate_slots.shape)
            slot_owners[candidate_slots] = key_indices
            collision_free = (
                (slot_owners[candidate_slots] == key_indices)
                & ~occupied[candidate_slots]
            ).all(axis=1)
            occupied[candidate_slots[collision_free]] = True
            pilots[pending[collision_free]] = pilot
            pending = pending[~collision_free]

    pilots[sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
