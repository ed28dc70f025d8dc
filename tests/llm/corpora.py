"""Helpers for building small test corpora. All text is synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ru te van sol pré żu ne bi do fe gu".split()

# Names that collide with the operators' internal columns, plus edge cases for column name resolution.
CONFLICTING_COLUMNS = (
    "key",
    "score",
    "digest",
    "words",
    "ids",
    "group",
    "row",
    "kept",
    "host",
    "side",
    "_0",
    "a.b",
    "Key",
)


def make_random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, rate: float) -> str:
    """Replace each word in `text` with a random word, with probability `rate`."""
    return " ".join(
        make_random_text(rng, 1) if rng.random() < rate else word
        for word in text.split()
    )


def create_documents_df(spark, texts) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
