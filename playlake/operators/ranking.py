"""Top-N rows per key, deduplication and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.joins import (
    fits_broadcast,
    hash_keys,
    lookup,
    filter_by_key_hashes,
)
from playlake.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def nulls_last(column_names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last, so tie-breaks prefer non-null values."""
    return [F.asc_nulls_last(name) for name in column_names]


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, size: int, rank: str
) -> DataFrame:
    """Return the first `size` rows per key, numbered from 1 in the column named by `rank`.

    The filter applies directly to the row number, so for sizes up to 1,000 Spark also applies the limit
    before the shuffle. A hot key then shuffles `size` rows per map task instead of all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= size)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order`. Null keys compare equal."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def first_per_key_in_place(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Deduplicate like `first_per_key`, optimized for wide `rows` that are cheap to scan three times.

    Duplicate keys are found by shuffling their hashes. If those can be broadcast, only their rows are shuffled.
    """
    counts = hash_keys(rows, keys).groupBy("_hash").count()
    duplicate_hashes = checkpoint(counts.filter(F.col("count") > 1).drop("count"))
    if not fits_broadcast(duplicate_hashes):
        return first_per_key(rows, keys, order)
    unique_rows, possible_duplicates = (
        filter_by_key_hashes(rows, F.broadcast(duplicate_hashes), keys, how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(first_per_key(possible_duplicates, keys, order))


def add_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based global row number by `order`, which must have no ties.

    Each range partition is numbered independently; only per-partition counts go through a single task.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_rows.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (cumulative_count - F.col("last_row")).alias("_shift")
    )
    rows_with_offset = lookup(sorted_rows, offsets, ["_range"], "inner")
    return rows_with_offset.select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias(name)
    )
