"""A cuckoo filter (Fan et al., 2014): compact approximate set membership with deletion."""

import random

import numpy as np

SLOTS = 4
MAX_KICKS = 500
MIN_BUCKETS = 16


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost an entry and must be rebuilt."""


class CuckooFilter:
    """Stores 16-bit fingerprints of keys, where each key is a row of two well-mixed 64-bit hashes.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, packed: bytes):
        self.buckets = np.frombuffer(packed, "<u2").reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with a load factor of at most 50%."""
        num_buckets = max(MIN_BUCKETS, 1 << (2 * len(keys) // SLOTS).bit_length())
        while True:
            cuckoo_filter = cls(bytes(num_buckets * SLOTS * 2))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def pack(self) -> bytes:
        """Serialize the filter to the byte format accepted by the constructor."""
        return self.buckets.tobytes()

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        fingerprints, primary, alternate = self._places(keys)
        slots = np.hstack([self.buckets[primary], self.buckets[alternate]])
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must be absent, evicting entries to alternate buckets as needed."""
        rng = random.Random(0)
        for fingerprint, primary, bucket in zip(*self._places(keys), strict=True):
            if self._swap(primary, 0, fingerprint):
                continue
            for _ in range(MAX_KICKS):
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(SLOTS)
                fingerprint, self.buckets[bucket, slot] = (
                    int(self.buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys."""
        for fingerprint, primary, alternate in zip(*self._places(keys), strict=True):
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("the filter does not hold a key that is to be deleted")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's nonzero fingerprint and its primary and alternate bucket indices."""
        fingerprints = (keys[:, 1] % 0xFFFF + 1).astype(np.int64)
        primary = (keys[:, 0] % len(self.buckets)).astype(np.int64)
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(
        self, bucket: int | np.ndarray, fingerprint: int | np.ndarray
    ) -> int | np.ndarray:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % len(self.buckets)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Replace the first `old` in the bucket with `new`, and return whether it was found."""
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots
