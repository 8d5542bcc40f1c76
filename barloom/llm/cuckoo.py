"""A vectorized cuckoo filter (Fan et al., 2014) that operates on arrays of keys.

Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the other and the
fingerprint, so an entry can be relocated without its key and, unlike in a Bloom filter, deleted. Keys are 64-bit hashes.
The false positive rate is about 1 in 10,000, and there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

from barloom.llm.batches import mix64

_BUCKET_SLOTS = 4
_EMPTY = 0
_MAX_EVICTIONS = 500
# Maximum load factor of a new filter, leaving room for more keys. Insertions begin to fail at about 0.95.
_INITIAL_LOAD = 0.75


class CuckooFilter:
    """A cuckoo filter whose bucket count is a power of two."""

    def __init__(self, table: np.ndarray) -> None:
        self._table = table

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``keys``, sized with some headroom for later insertions."""
        num_buckets = (
            1
            << (
                max(math.ceil(len(keys) / _INITIAL_LOAD / _BUCKET_SLOTS), 2) - 1
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, _BUCKET_SLOTS), "<u2"))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(_as_table(data).copy())

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._table)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        return _probe(self._table, keys, 0, len(self._table))

    def insert(self, keys: np.ndarray) -> bool:
        """Insert one entry per key. Return False if the filter is too full; it has lost entries and must be rebuilt."""
        buckets, fingerprints = _locate(keys, len(self._table))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            selected = np.unique(buckets, return_index=True)[1]
            is_empty = self._table[buckets[selected]] == _EMPTY
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_BUCKET_SLOTS, size=len(selected)),
            )
            positions = buckets[selected], slots
            self._table[positions], fingerprints[selected] = (
                fingerprints[selected],
                self._table[positions],
            )
            buckets[selected] = _other(
                buckets[selected], fingerprints[selected], len(self._table)
            )
            buckets = buckets[fingerprints != _EMPTY]
            fingerprints = fingerprints[fingerprints != _EMPTY]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete one entry per key. Only delete inserted keys, or a collision could remove another key's entry."""
        buckets, fingerprints = _locate(keys, len(self._table))
        while len(fingerprints):
            in_bucket = (self._table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket, buckets, _other(buckets, fingerprints, len(self._table))
            )
            selected = np.unique(buckets, return_index=True)[1]
            matches = self._table[buckets[selected]] == fingerprints[selected, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key that is to be deleted is not in the filter")
            self._table[buckets[selected], matches.argmax(axis=1)] = _EMPTY
            buckets = np.delete(buckets, selected)
            fingerprints = np.delete(fingerprints, selected)


class FilterBank:
    """Per-shard filters concatenated into one array for vectorized lookups across shards."""

    def __init__(self, serialized_filters: Mapping[int, bytes], shards: int) -> None:
        empty_filter = CuckooFilter.holding(np.empty(0, np.int64)).to_bytes()
        tables = [
            _as_table(serialized_filters.get(shard, empty_filter))
            for shard in range(shards)
        ]
        self._table = np.concatenate(tables)
        self._sizes = np.array(list(map(len, tables)), np.uint64)
        self._starts = self._sizes.cumsum() - self._sizes

    def may_contain(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        return _probe(self._table, keys, self._starts[shards], self._sizes[shards])


def _as_table(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2").reshape(-1, _BUCKET_SLOTS)


def _probe(
    table: np.ndarray,
    keys: np.ndarray,
    offset: np.ndarray | int,
    num_buckets: np.ndarray | int,
) -> np.ndarray:
    buckets, fingerprints = _locate(keys, num_buckets)
    candidates = np.hstack(
        [
            table[offset + buckets],
            table[offset + _other(buckets, fingerprints, num_buckets)],
        ]
    )
    return (candidates == fingerprints[:, None]).any(axis=1)


def _locate(
    keys: np.ndarray, num_buckets: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.view(np.uint64)
    return keys % num_buckets, np.maximum(keys >> 48, 1).astype(np.uint16)


def _other(
    buckets: np.ndarray, fingerprints: np.ndarray, num_buckets: np.ndarray | int
) -> np.ndarray:
    return buckets ^ ((mix64(fingerprints.astype(np.uint64)) | 1) % num_buckets)
