"""Access to the archive, a directory that stores the service's deliveries as Parquet tables.

The named queries in every package take an archive directory as their `data_dir`.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlake.parallel import run_concurrently
from playlake.sources.files import join_path
from playlake.sources.raw_zone import LOG_DATA, SONG_DATA, RawZone
from playlake.sources.schemas import (
    ARCHIVED_LINE_SCHEMA,
    DELIVERED_EVENT_SCHEMA,
    SONG_RECORD_SCHEMA,
)
from playlake.sources.scratch import make_scratch_path

# Maps each table that stores raw files as one row per line to its source feed.
LINE_TABLES = {
    "song_lines": SONG_DATA,
    "song_backfill": SONG_DATA,
    "log_lines": LOG_DATA,
    "log_backfill": LOG_DATA,
}

ARCHIVE_TABLES = {
    "song_records": SONG_RECORD_SCHEMA,
    "song_updates": SONG_RECORD_SCHEMA,
    "log_events": DELIVERED_EVENT_SCHEMA,
    "log_increment": DELIVERED_EVENT_SCHEMA,
    **dict.fromkeys(LINE_TABLES, ARCHIVED_LINE_SCHEMA),
}


def read_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(ARCHIVE_TABLES[table_name]).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )


def list_delivery_dates(events: DataFrame) -> list[date]:
    """Return the distinct delivery dates of the log files in ascending order."""
    return sorted(
        file_date for (file_date,) in events.select("file_date").distinct().collect()
    )


def restore_lines(raw_zone: RawZone, data_dir: str, *table_names: str) -> None:
    """Restore the files from the given line tables into an existing raw zone."""
    restore_tasks = [
        partial(
            raw_zone.land,
            read_archive(raw_zone.spark, data_dir, name),
            LINE_TABLES[name],
            name,
        )
        for name in table_names
    ]
    run_concurrently(raw_zone.spark, *restore_tasks)


def restore_raw_zone(spark: SparkSession, data_dir: str, *table_names: str) -> RawZone:
    """Create a raw zone in the shared scratch directory and restore the given line tables into it."""
    raw_zone = RawZone(spark, make_scratch_path(spark, "raw"))
    restore_lines(raw_zone, data_dir, *table_names)
    return raw_zone
