"""In-memory suffix array for a single text shard within a task.

Only the first `width` bytes of a suffix (its window) determine whether it starts a long duplicate substring. Suffixes
are therefore sorted by that prefix only, and shorter suffixes are excluded.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import gcd

import numpy as np
import zstandard

from playlake.llm.arrays import sliding_view, pad_bytes, concat_ranges, find_runs

# A document chunk: its start in the shard's text, document key, offset within the document, and anchor.
CHUNK_DTYPE = np.dtype(
    [("start", "<i8"), ("key", "<i8"), ("offset", "<i8"), ("anchor", "<i8")]
)
SPAN_DTYPE = np.dtype([("key", "<i8"), ("start", "<i8"), ("end", "<i8")])

_HEADER_FORMAT = "<3q"


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over `text`, the concatenated chunks described by `pieces`. `suffixes` are offsets into `text`."""

    width: int
    text: np.ndarray
    pieces: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def unsorted(
        cls, width: int, text: np.ndarray, offsets: np.ndarray, *metadata: np.ndarray
    ) -> "SuffixArray":
        """Build an unsorted array from chunks bounded by `offsets`. `metadata` is their keys, offsets and anchors."""
        chunks = np.rec.fromarrays([offsets[:-1], *metadata], CHUNK_DTYPE).view(
            CHUNK_DTYPE, np.ndarray
        )
        return cls(
            width,
            text,
            chunks,
            concat_ranges(offsets[:-1], np.diff(offsets) - width + 1),
        )

    @classmethod
    def chained(cls, parts: Sequence["SuffixArray"]) -> "SuffixArray":
        """Concatenate the texts and suffixes of `parts` in preparation for a merge."""
        shifts = np.cumsum([0, *(len(part.text) for part in parts[:-1])])
        chunks = np.concatenate([part.pieces for part in parts])
        chunks["start"] += np.repeat(shifts, [len(part.pieces) for part in parts])
        suffixes = np.concatenate(
            [part.suffixes + shift for part, shift in zip(parts, shifts)]
        )
        return cls(
            parts[0].width,
            np.concatenate([part.text for part in parts]),
            chunks,
            suffixes,
        )

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "SuffixArray":
        raw = zstandard.decompress(compressed)
        width, n_chunks, n_suffixes = struct.unpack_from(_HEADER_FORMAT, raw)
        section_ends = np.cumsum(
            [
                struct.calcsize(_HEADER_FORMAT),
                n_chunks * CHUNK_DTYPE.itemsize,
                4 * n_suffixes,
            ]
        )
        _, chunks, byte_planes, text = np.split(
            np.frombuffer(raw, np.uint8), section_ends
        )
        suffixes = (
            np.ascontiguousarray(byte_planes.reshape(4, -1).T).view("<u4").ravel()
        )
        return cls(width, text, chunks.view(CHUNK_DTYPE), suffixes.astype(np.int64))

    def __bytes__(self) -> bytes:
        # Split the positions into byte planes so that their unused high bytes compress well.
        byte_planes = self.suffixes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        header = struct.pack(
            _HEADER_FORMAT, self.width, len(self.pieces), len(self.suffixes)
        )
        return zstandard.compress(
            header
            + self.pieces.tobytes()
            + byte_planes.tobytes()
            + self.text.tobytes(),
            1,
        )

    def __len__(self) -> int:
        return len(self.suffixes)

    def scanned(self, *, merging: bool) -> tuple["SuffixArray", np.ndarray]:
        """Sort the suffixes and deduplicate them by window. Set `merging` if they consist of a few sorted runs.

        Returns the array with one suffix per distinct window, and the spans of all duplicated windows.
        When merging, the suffix from the earliest run is kept.
        """
        text = pad_bytes(self.text)
        prefixes = sliding_view(text, ">u8")[self.suffixes] >> np.uint64(
            8 * max(8 - self.width, 0)
        )
        order = np.argsort(prefixes, stable=merging)
        suffixes = self.suffixes[order]
        prefixes = prefixes[order]

        # An 8-byte prefix distinguishes most suffixes, so only ties need a full window comparison.
        tied = np.flatnonzero(
            _has_adjacent_flag(prefixes[1:] == prefixes[:-1], len(prefixes))
        )
        windows = sliding_view(text, f"V{self.width}")[suffixes[tied]]
        order = np.argsort(windows, stable=True)
        suffixes[tied] = suffixes[tied[order]]

        itemsize = gcd(self.width, 8)
        window_ints = (
            windows.view(f"u{itemsize}")
            .reshape(-1, self.width // itemsize)
            .take(order, axis=0)
        )
        equals_next = (window_ints[1:] == window_ints[:-1]).all(axis=1)
        duplicates = suffixes[tied[_has_adjacent_flag(equals_next, len(tied))]]
        return replace(
            self, suffixes=np.delete(suffixes, tied[1:][equals_next])
        ), self._spans(np.sort(duplicates))

    def subset(self, selection: np.ndarray | slice = slice(None)) -> "SuffixArray":
        """Return the selected suffixes in order, compacting the text to the bytes that their windows cover."""
        suffixes = self.suffixes[selection]
        position_order = np.argsort(suffixes)
        starts, sizes, counts, chunks = self._covered(suffixes[position_order])
        chunks["offset"] += starts - chunks["start"]
        chunks["start"] = np.cumsum(sizes) - sizes
        shifts = np.empty_like(suffixes)
        shifts[position_order] = np.repeat(chunks["start"] - starts, counts)
        text_slices = (
            self.text[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        )
        return SuffixArray(
            self.width,
            np.frombuffer(b"".join(text_slices), np.uint8),
            chunks,
            suffixes + shifts,
        )

    def anchors(self) -> np.ndarray:
        """Return the anchor of each suffix."""
        return np.repeat(
            self.pieces["anchor"], np.diff(self.pieces["start"], append=len(self.text))
        )[self.suffixes]

    def _spans(self, positions: np.ndarray) -> np.ndarray:
        starts, sizes, _, chunks = self._covered(positions)
        offsets = chunks["offset"] + starts - chunks["start"]
        return np.rec.fromarrays(
            [chunks["key"], offsets, offsets + sizes], SPAN_DTYPE
        ).view(SPAN_DTYPE, np.ndarray)

    def _covered(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge overlapping windows at ascending `positions`, returning each span's start, size, window count and chunk.

        Windows from different chunks never overlap, so each span lies within a single chunk.
        """
        run_starts, counts = find_runs(np.diff(positions) < self.width, len(positions))
        starts = positions[run_starts]
        chunks = self.pieces[np.searchsorted(self.pieces["start"], starts, "right") - 1]
        return (
            starts,
            positions[run_starts + counts - 1] + self.width - starts,
            counts,
            chunks,
        )


def _has_adjacent_flag(pair_flags: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the `size` items that is true for both items of each adjacent pair set in `pair_flags`."""
    mask = np.zeros(size, bool)
    mask[1:] = pair_flags
    mask[:-1] |= pair_flags
    return mask
