"""Blocking keys for fuzzy joins: match all strings within edit distance 2, with few false positives.

Each string is split into three segments. Two edits leave at least one segment intact: the prefix, the
suffix, or otherwise the middle, which the single preceding edit shifts by at most one position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 2


def pieces(text: Column) -> Column:
    """Return the three segment hashes used to index a string."""
    return _segment_hashes(text, _segment_width(F.length(text)), shifts=(0,))


def probe_hashes(text: Column) -> Column:
    """Return distinct probe hashes. At least one is in the `pieces` of any string within edit distance 2."""
    length = F.length(text)
    widths = F.sequence(
        _segment_width(F.greatest(length - MAX_EDITS, F.lit(0))),
        _segment_width(length + MAX_EDITS),
    )
    return F.array_distinct(
        F.flatten(
            F.transform(
                widths, lambda width: _segment_hashes(text, width, shifts=(-1, 0, 1))
            )
        )
    )


def _segment_width(length: Column) -> Column:
    return (length / 3).cast("int")


def _segment_hashes(text: Column, width: Column, shifts: tuple[int, ...]) -> Column:
    middle_segments = [
        ("middle", F.substr(text, width + 1 + shift, width)) for shift in shifts
    ]
    segments = [
        ("head", F.left(text, width)),
        *middle_segments,
        ("tail", F.right(text, width)),
    ]
    return F.array(
        *(F.xxhash64(F.lit(position), segment) for position, segment in segments)
    )
