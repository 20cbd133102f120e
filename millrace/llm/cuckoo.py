"""A vectorized cuckoo filter (Fan et al., 2014) that operates on arrays of 64-bit key hashes."""

import numpy as np

from millrace.llm.words import mix64

_SLOTS_PER_BUCKET = 4
_FINGERPRINT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0
_INITIAL_LOAD_FACTOR = 0.7
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when insertion runs out of slots. The filter has lost keys and must be rebuilt with more capacity."""


class CuckooFilter:
    """Approximate set membership with deletion, no false negatives, and a false positive rate of about 1 in 10,000.

    Each key is stored as a 16-bit fingerprint in one of two buckets, either of which can be derived from the other
    and the fingerprint. Only keys that were previously added may be removed.
    """

    def __init__(self, data: bytes) -> None:
        self._buckets = (
            np.frombuffer(data, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``hashes``, with spare capacity."""
        n_buckets = (
            1
            << int(
                len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while True:
            cuckoo_filter = cls(
                bytes(n_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
            try:
                cuckoo_filter.add(hashes)
            except FilterFullError:
                n_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format accepted by the constructor."""
        return self._buckets.tobytes()

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false only for keys that are definitely absent."""
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            [
                self._buckets[buckets],
                self._buckets[self._alternate(buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert keys, evicting existing fingerprints to their alternate buckets as needed."""
        fingerprints, buckets = self._locate(np.sort(hashes))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                return
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._buckets[targets] == _EMPTY_SLOT
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(targets)),
            )
            fingerprints[indices], self._buckets[targets, slots] = (
                self._buckets[targets, slots],
                fingerprints[indices],
            )
            buckets[indices] = self._alternate(targets, fingerprints[indices])
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                buckets[fingerprints != _EMPTY_SLOT],
            )
        raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Delete one fingerprint per key."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            in_bucket = (self._buckets[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket, buckets, self._alternate(buckets, fingerprints)
            )
            targets, indices = np.unique(buckets, return_index=True)
            matches = self._buckets[targets] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("A key that was never added can't be removed")
            self._buckets[targets, matches.argmax(axis=1)] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Rehash because keys in the same shard have some bits in common.
        mixed = mix64(hashes.astype(np.uint64))
        fingerprints = np.maximum(mixed >> np.uint64(48), 1).astype(_FINGERPRINT_DTYPE)
        return fingerprints, mixed % np.uint64(len(self._buckets))

    def _alternate(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ mix64(fingerprints.astype(np.uint64)) % np.uint64(
            len(self._buckets)
        )
