"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

import numpy as np

from riskloom.llm.tokens import splitmix64

SLOTS_PER_BUCKET = 4
BUCKET_BYTES = 2 * SLOTS_PER_BUCKET
_EMPTY = 0
_MAX_KICKS = 500


class CuckooFilter:
    """Stores 16-bit fingerprints of random 64-bit keys, each in one of two candidate buckets.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, data: bytes) -> None:
        """Deserialize a filter with a power-of-two bucket count. All zeros is an empty filter."""
        self._slots = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = np.uint64(len(self._slots) - 1)

    def to_bytes(self) -> bytes:
        """Serialize the filter."""
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be in the set."""
        buckets, fps = self._locate(keys)
        slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fps)]]
        )
        return (slots == fps[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys not already in the set. Return False on overflow, leaving the filter invalid."""
        buckets, fps = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(buckets):
                break
            # Insert one fingerprint per target bucket, evicting a random one if the bucket is full.
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self._slots[targets] == _EMPTY
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fps[indices], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fps[indices],
            )
            pending = fps != _EMPTY
            fps = fps[pending]
            buckets = self._other(buckets[pending], fps)
        return not len(buckets)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, which must be in the set."""
        buckets, fps = self._locate(keys)
        while len(buckets):
            in_bucket = (self._slots[buckets] == fps[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fps))
            targets, indices = np.unique(buckets, return_index=True)
            matches = self._slots[targets] == fps[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a deleted key wasn't in the filter")
            self._slots[targets, matches.argmax(axis=1)] = _EMPTY
            buckets = np.delete(buckets, indices)
            fps = np.delete(fps, indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return keys & self._mask, np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64(fingerprints.astype(np.uint64)) & self._mask)
