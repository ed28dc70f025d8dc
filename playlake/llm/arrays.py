"""NumPy helpers for text stored as a flat byte array."""

import numpy as np
import pyarrow as pa

# Odd hashing constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(continues_run: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths for `size` items. `continues_run[i]` means items i and i + 1 share a run."""
    starts = np.flatnonzero(np.concatenate([[True], ~continues_run])[:size])
    return starts, np.diff(starts, append=size)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a non-null string or binary array, and its offsets (each start plus the final end)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_bytes(data: np.ndarray) -> np.ndarray:
    """Zero-pad `data` so that a 64-bit integer can be read at every original offset."""
    return np.concatenate([data, np.zeros(8, np.uint8)])


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` as overlapping `dtype` values with a one-byte stride."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


class HashTable:
    """Maps unsigned 64-bit `keys` to `values`, optimized for lookups that mostly miss."""

    _SLOT_BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        self._occupied = np.zeros(2**self._SLOT_BITS, bool)
        self._occupied[self._slots(keys)] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `query_keys` present in the table, and their values."""
        candidates = np.flatnonzero(self._occupied[self._slots(query_keys)])
        entries = np.minimum(
            np.searchsorted(self._keys, query_keys[candidates]), len(self._keys) - 1
        )
        found = self._keys[entries] == query_keys[candidates]
        return candidates[found], self._values[entries[found]]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - self._SLOT_BITS)).view(
            np.int64
        )
