"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of about two. Each bucket stores a pilot: an integer that is mixed with its keys'
fingerprints to map them to collision-free slots. The n keys therefore occupy exactly the slots 0 to n - 1, and
a lookup reads a single pilot. A negative pilot directly encodes the slot of a single-key bucket.
"""

import numpy as np

PILOT = np.dtype("<i4")

_MAX_PILOT = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of `num_keys` keys."""
    return num_keys // 2 + 1


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Compute each key's slot from its fingerprint and its bucket's pilot. Unknown keys map to an arbitrary slot."""
    displaced = mix64(
        fingerprints.view(np.uint64) ^ mix64(pilots.astype(np.uint64))
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest buckets first, testing each pilot on all buckets of a size at once."""
    num_keys = len(buckets)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    key_order = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = key_order[sizes[buckets[key_order]] == size].reshape(-1, size)
        for pilot in range(_MAX_PILOT):
            if not len(pending):
                break
            slots = compute_slots(fingerprints[pending], np.array([pilot]), num_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates].ravel(), return_inverse=True, return_counts=True
            )
            assigned = candidates[
                (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            ]
            occupied[slots[assigned]], pilots[buckets[pending[assigned, 0]]] = (
                True,
                pilot,
            )
            pending = np.delete(pending, assigned, axis=0)
        else:
            raise ValueError("Two keys have the same bucket and fingerprint")
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
