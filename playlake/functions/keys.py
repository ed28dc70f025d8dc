"""Identifiers, join keys and predicates over key columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, with optional leading and trailing ASCII whitespace.
_INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"

MATCH_KEYS = ("title_key", "artist_key", "duration_key")


def integer_id(text: Column) -> Column:
    """Parse `text` as a 32-bit integer. Return null for non-numeric, fractional or out-of-range values."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def stable_id(*cols: Column | str) -> Column:
    """Build a deterministic id: the SHA-256 hex digest of the non-null values joined by '|'."""
    return F.sha2(F.concat_ws("|", *cols), 256)


def match_keys(
    title: Column | str, artist: Column | str, duration_seconds: Column | str
) -> dict[str, Column]:
    """Build the three normalized join keys that match a play to a catalog song."""
    return dict(
        zip(MATCH_KEYS, (F.lower(title), F.lower(artist), F.round(duration_seconds, 2)))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true where all the columns are non-null. Unlike `dropna`, this does not treat NaN as missing."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def explode_symmetric_pairs(first: str, second: str) -> Column:
    """Explode the `first` and `second` columns into two rows: the original pair and the swapped pair."""
    return F.inline(
        F.array(
            F.struct(first, second),
            F.struct(F.col(second).alias(first), F.col(first).alias(second)),
        )
    )
