"""Compaction of the small files produced by daily loads and streaming writes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.operators.joins import lookup
from playlake.operators.ranking import first_per_key_in_place
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import ParquetTable, Partition

log = logging.getLogger(__name__)


def get_partition_file_stats(table: ParquetTable) -> DataFrame:
    """Count the `rows` and non-empty `files` in each partition without reading any data columns."""
    partition_cols = table.spec.partition_by
    rows_per_file = (
        table.read()
        .select(*partition_cols, F.input_file_name().alias("file"))
        .groupBy(*partition_cols, "file")
        .count()
    )
    return rows_per_file.groupBy(*partition_cols).agg(
        F.zeroifnull(F.sum("count")).alias("rows"), F.count("*").alias("files")
    )


def compact(table: ParquetTable) -> list[Partition]:
    """Rewrite the partitions that have more files than their row count requires, and return them.

    The new files are published only if every partition's row count is unchanged.
    """
    table.recover()
    table = table.as_stored()
    fragmented = {
        tuple(partition): row_count
        for *partition, row_count, file_count in get_partition_file_stats(
            table
        ).collect()
        if file_count > table.files_needed(row_count)
    }
    if fragmented:
        table.rewrite(fragmented, table.read(fragmented), expect=fragmented)
    log.info("compacted %d partitions of %s", len(fragmented), table.spec.name)
    return list(fragmented)


def compact_fact(fact: ParquetTable) -> DataFrame:
    """Compact the fact table and report each month's play counts with its file counts before and after."""
    files_before = checkpoint(
        get_partition_file_stats(fact).select(
            *MONTH_COLUMNS, F.col("files").alias("files_before")
        )
    )
    compact(fact)
    files_after = get_partition_file_stats(fact).select(
        *MONTH_COLUMNS, F.col("files").alias("files_after")
    )
    summary = _summarize_months(fact.read())
    return lookup(
        lookup(summary, files_before, MONTH_COLUMNS, nulls_match=True),
        files_after,
        MONTH_COLUMNS,
        nulls_match=True,
    )


def _summarize_months(songplays: DataFrame) -> DataFrame:
    """Count plays, distinct IDs and matched plays per month.

    IDs are long and rarely duplicated, so deduplication shuffles their hashes first.
    """
    key = [*MONTH_COLUMNS, "songplay_id"]
    unique_ids = first_per_key_in_place(songplays.select(*key), key, key)
    id_counts = unique_ids.groupBy(*MONTH_COLUMNS).agg(
        F.count("songplay_id").alias("distinct_ids")
    )
    play_counts = songplays.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("plays"), F.count("song_id").alias("matched_plays")
    )
    return lookup(play_counts, id_counts, MONTH_COLUMNS, nulls_match=True).select(
        *MONTH_COLUMNS, "plays", "distinct_ids", "matched_plays"
    )
