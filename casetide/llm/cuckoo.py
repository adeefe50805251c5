"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set with deletion and no false negatives."""

import numpy as np

KEY_BYTES = 16
SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500

_KEY_DTYPE = np.dtype(
    {"names": ["bucket", "mark"], "formats": ["<i8", "<u2"], "itemsize": KEY_BYTES}
)


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two buckets; the false positive rate is about 1 in 10,000.

    Keys are digests of `KEY_BYTES` bytes, concatenated into one byte array.
    """

    def __init__(self, table: bytes):
        self._table = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct ``keys``, with capacity for at least twice as many."""
        n_buckets = 1 << (2 * len(keys) // KEY_BYTES // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format the constructor accepts."""
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present."""
        buckets, fingerprints = self._locate(keys)
        candidates = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys that are not yet present. Return False if they do not fit; the filter must then be rebuilt."""
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Each round, one fingerprint per bucket takes a free slot or evicts another to its alternate bucket.
            target_buckets, indices = np.unique(buckets, return_index=True)
            is_free = self._table[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(indices)),
            )
            fingerprints[indices], self._table[target_buckets, slots] = (
                self._table[target_buckets, slots],
                fingerprints[indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a stored key's fingerprint."""
        buckets, fingerprints = self._locate(keys)
        for _ in range(4 * SLOTS_PER_BUCKET):
            matches = self._table[buckets] == fingerprints[:, None]
            found = np.flatnonzero(matches.any(axis=1))
            flat_slots, indices = np.unique(
                buckets[found] * SLOTS_PER_BUCKET + matches[found].argmax(axis=1),
                return_index=True,
            )
            self._table.flat[flat_slots] = 0
            buckets = np.delete(self._other(buckets, fingerprints), found[indices])
            fingerprints = np.delete(fingerprints, found[indices])

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fields = keys.view(_KEY_DTYPE)
        return fields["bucket"] & (len(self._table) - 1), np.maximum(fields["mark"], 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Derive each fingerprint's alternate bucket from its current one, so it can be relocated without its key."""
        return buckets ^ (
            (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) & (len(self._table) - 1)
        )
