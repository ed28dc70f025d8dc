"""A cuckoo filter over digests (Fan et al., 2014). Uses about three bytes per entry and supports deletion."""

import struct
from array import array
from collections.abc import Collection
from itertools import count
from random import Random

_SLOTS = 4
_MAX_KICKS = 500
_MAX_LOAD = 0.9
# The first eight bytes of a digest select its shard; the next ten provide its bucket and fingerprint.
_DIGEST_STRUCT_FORMAT = "<8xQH"


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(self, slots: bytes = bytes(2 * _SLOTS)):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS - 1

    @classmethod
    def holding(cls, digests: Collection[bytes], room: int = 0) -> "CuckooFilter":
        """Build a filter from distinct `digests` with capacity for `room` more, doubling its size until all fit."""
        for bucket_bits in count(
            int((len(digests) + room) / _MAX_LOAD / _SLOTS).bit_length()
        ):
            cuckoo_filter = cls(bytes(2 * _SLOTS << bucket_bits))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._places(digest)
        return any(
            fingerprint in self._slots[bucket * _SLOTS : (bucket + 1) * _SLOTS]
            for bucket in buckets
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, meaning a fingerprint was lost and the filter must be rebuilt."""
        fingerprint, buckets = self._places(digest)
        if any(self._replace(bucket, 0, fingerprint) for bucket in buckets):
            return True
        bucket, rng = buckets[0], Random(fingerprint)
        for _ in range(_MAX_KICKS):
            slot = bucket * _SLOTS + rng.randrange(_SLOTS)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
        return False

    def remove(self, digest: bytes) -> bool:
        """Delete a digest and return whether it was found.

        The digest must have been added; otherwise this may delete a colliding digest's fingerprint.
        """
        fingerprint, buckets = self._places(digest)
        return any(self._replace(bucket, fingerprint, 0) for bucket in buckets)

    def _places(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        bucket_hash, fingerprint = struct.unpack_from(_DIGEST_STRUCT_FORMAT, digest)
        bucket = bucket_hash & self._mask
        fingerprint = fingerprint or 1
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) & self._mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._slots[bucket * _SLOTS : (bucket + 1) * _SLOTS]
        if old in fingerprints:
            self._slots[bucket * _SLOTS + fingerprints.index(old)] = new
        return old in fingerprints
