"""Text cleaning helpers. Only ASCII spaces are trimmed; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column | str) -> Column:
    """Trim `text` and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def lower_trim(text: Column | str) -> Column:
    """Trim and lowercase `text` to normalize it for comparison."""
    return F.lower(F.trim(text))
