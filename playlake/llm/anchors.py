"""Minimizer-based text chunking, used to co-locate identical windows without shuffling every window.

A window's anchor is its minimizer: the substring with the smallest hash (Roberts et al., 2004). It depends only on
the window's bytes, so identical windows have the same anchor regardless of position. Adjacent windows usually
share an anchor and are merged into one chunk.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from playlake.llm.arrays import GOLDEN_RATIO_64, mix64, sliding_view, find_runs

# Number of windows processed per block. Positions within a block must fit in the low bits cleared from each hash.
_BLOCK_WINDOWS = 2**15
_POSITION_BITS = np.uint64(24)
MAX_WINDOW_BYTES = 2**16


class AnchoredChunks(NamedTuple):
    """Per-chunk arrays: source text index (`owner`), `start` offset in the buffer, number of `windows`, and `anchor`.

    `uses` counts the anchor's occurrences in the chunk, and exceeds one only in periodic text.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes in `data`."""
    span = 8 if size >= 8 else 1
    hashes = mix64(sliding_view(data, f"<u{span}") + GOLDEN_RATIO_64)
    return _sliding_window_reduce(
        hashes,
        span,
        size,
        lambda left, right: (left ^ (left >> np.uint64(29))) * GOLDEN_RATIO_64 + right,
    )


def iter_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Iterator[AnchoredChunks]:
    """Yield the chunks of the texts starting at `offsets`. Each `width`-byte window belongs to exactly one chunk."""
    boundaries = np.concatenate([offsets, offsets - width + 1])
    for base in range(0, len(data) - width + 1, _BLOCK_WINDOWS):
        hashes = substring_hashes(
            data[base : base + _BLOCK_WINDOWS + width - 1], anchor_bytes
        )
        packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_window_reduce(
            packed_hashes, 1, width - anchor_bytes + 1, np.minimum
        )

        continues_run = minimizers[1:] == minimizers[:-1]
        continues_run[
            boundaries[(boundaries > base) & (boundaries < base + len(minimizers))]
            - base
            - 1
        ] = False
        starts, window_counts = find_runs(continues_run, len(minimizers))
        text_indices = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + width <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_indices = text_indices[in_bounds]
        # Rehash the minimizers, since minimum hashes are biased toward leading zeros.
        anchors = mix64(
            hashes[minimizers[starts] & np.uint64(2**_POSITION_BITS - 1)]
        ).view(np.int64)

        run_starts, occurrences = find_runs(
            (np.diff(anchors) == 0) & (np.diff(text_indices) == 0), len(starts)
        )
        yield AnchoredChunks(
            text_indices[run_starts],
            base + starts[run_starts],
            np.add.reduceat(window_counts, run_starts),
            anchors[run_starts],
            occurrences,
        )


def build_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> AnchoredChunks:
    """Concatenate the output of `iter_anchored_chunks`."""
    empty = AnchoredChunks(*np.zeros((len(AnchoredChunks._fields), 0), np.int64))
    return AnchoredChunks(
        *map(
            np.concatenate,
            zip(empty, *iter_anchored_chunks(data, offsets, width, anchor_bytes)),
        )
    )


def _sliding_window_reduce(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from `span` to `target_span` positions by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
