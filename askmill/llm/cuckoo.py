"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): a compact probabilistic set that supports deletion.

It has no false negatives and a false positive rate of about 1 in 10,000.
"""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
MAX_EVICTIONS = 500
INITIAL_LOAD = 0.8

_ODD_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter with buckets of 16-bit tags. Keys must be well-mixed 64-bit hashes. Tag 0 marks an empty slot."""

    def __init__(self, table: bytes):
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, SLOTS).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def with_room_for(cls, n_keys: int) -> CuckooFilter:
        n_buckets = 1 << max(4, int(n_keys / SLOTS / INITIAL_LOAD).bit_length())
        return cls(bytes(2 * SLOTS * n_buckets))

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def _other_bucket(self, bucket, tag):
        return (bucket ^ (tag * _ODD_MULTIPLIER >> 8)) & self._mask

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's tag and its two candidate buckets."""
        tags = (keys >> 32) % 0xFFFF + 1
        buckets = keys & self._mask
        return tags, buckets, self._other_bucket(buckets, tags)

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._buckets[bucket].tolist()
        if old_tag in tags:
            self._buckets[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, primary, alternate = self._places(keys)
        return (
            (self._buckets[primary] == tags[:, None])
            | (self._buckets[alternate] == tags[:, None])
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys that are not already present. Return False on overflow; the filter must then be rebuilt larger."""
        rng = random.Random(0)
        for tag, primary, bucket in np.column_stack(self._places(keys)).tolist():
            if self._replace(primary, 0, tag):
                continue
            for _ in range(MAX_EVICTIONS):
                if self._replace(bucket, 0, tag):
                    break
                slot = rng.randrange(SLOTS)
                self._buckets[bucket, slot], tag = tag, int(self._buckets[bucket, slot])
                bucket = self._other_bucket(bucket, tag)
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove the tag of a colliding member."""
        for tag, primary, alternate in np.column_stack(self._places(keys)).tolist():
            if not (self._replace(primary, tag, 0) or self._replace(alternate, tag, 0)):
                raise KeyError("a key to delete is not in the filter")


def build_cuckoo_filter(keys: np.ndarray) -> CuckooFilter:
    """Build a filter from the given keys, doubling its capacity until they all fit."""
    capacity = len(keys)
    while not (cuckoo_filter := CuckooFilter.with_room_for(capacity)).insert(
        np.sort(keys)
    ):
        capacity *= 2
    return cuckoo_filter
