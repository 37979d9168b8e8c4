"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with good bit mixing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
UINT64_MASK = 2**64 - 1


class PerfectHash:
    """Map n distinct keys to n slots without collisions, so a lookup takes a single probe.

    Keys are assigned to buckets by hash. A multi-key bucket stores the first seed that maps all
    its keys to free slots. A single-key bucket stores its slot directly, as a negative number.
    """

    def __init__(self, keys: pa.BinaryArray):
        size = len(keys)
        hashes = _hash_keys(keys).tolist()
        if len(set(hashes)) != size or not size:
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        buckets = defaultdict(list)
        for position, key_hash in enumerate(hashes):
            buckets[key_hash % size].append(position)
        self._keys = keys
        self._seeds = np.zeros(size, np.int32)
        self._positions = np.empty(size, np.int32)
        free_slots = set(range(size))
        for bucket, key_indices in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(key_indices) == 1:
                slots = [free_slots.pop()]
                self._seeds[bucket] = ~slots[0]
            else:
                for seed in count():
                    slots = [
                        _displace(hashes[index], seed, size) for index in key_indices
                    ]
                    if len(free_slots.intersection(slots)) == len(key_indices):
                        break
                free_slots.difference_update(slots)
                self._seeds[bucket] = seed
            self._positions[slots] = key_indices

    def find(self, queries: pa.BinaryArray) -> np.ndarray:
        """Return the index of each query in the key array, or -1 if it is not found."""
        size = len(self._keys)
        hashes = _hash_keys(queries)
        seeds = self._seeds[hashes % size]
        displaced_slots = _displace(hashes, seeds.astype(np.uint64), size).astype(
            np.int32
        )
        positions = self._positions[np.where(seeds < 0, ~seeds, displaced_slots)]
        is_match = pc.equal(self._keys.take(positions), queries).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, positions, -1)


def _hash_keys(keys: pa.BinaryArray) -> np.ndarray:
    values = keys.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(keys))


def _displace(
    key_hash: int | np.ndarray, seed: int | np.ndarray, size: int
) -> int | np.ndarray:
    return ((((key_hash ^ seed) * HASH_MULTIPLIER) & UINT64_MASK) >> 32) % size
