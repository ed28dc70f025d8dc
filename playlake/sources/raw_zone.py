"""The raw zone: JSON Lines files at any depth under `song_data/` and `log_data/`.

A log file's date comes from its filename prefix, as in `2026-09-14-events.json`, falling back to its parent
directory, as in `day=2026-09-14`.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import utc_date
from playlake.sources.files import join_path, entries
from playlake.sources.json_lines import read_events, read_songs

SONG_DATA = "song_data"
LOG_DATA = "log_data"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
# Matches a path ending in `/YYYY` or `/YYYY/MM`.
_PERIOD_PATTERN = re.compile(r"/(\d{4}(?:/\d\d)?)\Z")


@dataclass(frozen=True)
class RawZone:
    """Append-only storage for raw input files under `root`, a directory or URI."""

    spark: SparkSession
    root: str

    def songs(self) -> DataFrame:
        """Read all song catalog records, including duplicates."""
        return read_songs(self.spark.read, join_path(self.root, SONG_DATA))

    def events(self) -> DataFrame:
        """Read all events. Each malformed line yields a row with `corrupt_record` set."""
        return read_events(self.spark.read, join_path(self.root, LOG_DATA))

    def located_events(self) -> DataFrame:
        """Like `events`, but add `file_date` for malformed lines; it is null if the file path has no date."""
        events_df = read_events(
            self.spark.read,
            join_path(self.root, LOG_DATA),
            file_date=F.col("_metadata.file_path"),
        )
        return events_df.withColumn(
            "file_date",
            F.when(F.isnotnull("corrupt_record"), _parse_path_date(F.col("file_date"))),
        )

    def events_of(self, day: date) -> DataFrame:
        """Read the events in the log files for `day`, adding `file_date`.

        No other file is opened, and directories for another year or month, like `2026/09`, are pruned before listing.
        """
        return read_events(
            self.spark.read, list(self._paths_of(day)), file_date=F.lit(day)
        )

    def event_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream events as log files arrive. If a path has no date, `file_date` is the UTC modification date."""
        reader = self.spark.readStream
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        file_date = F.coalesce(
            _parse_path_date(F.col("_metadata.file_path")),
            utc_date("_metadata.file_modification_time"),
        )
        return read_events(reader, join_path(self.root, LOG_DATA), file_date=file_date)

    def land(self, archived_df: DataFrame, feed: str, batch_name: str) -> None:
        """Restore archived lines as text files, in one subdirectory of `batch_name` per source directory.

        Each task writes the lines it read, so a very large source file causes no shuffle or straggler task.
        """
        source_dir = F.translate(
            F.regexp_replace("file_path", rf"\A{feed}/|/?[^/]*\z", ""), "/", "-"
        )
        archived_df.select("line", source_dir.alias("folder")).write.partitionBy(
            "folder"
        ).text(join_path(self.root, feed, batch_name))

    def land_by_day(self, archived_df: DataFrame, batch_name: str) -> None:
        """Like `land`, but partition log lines by day to preserve the date of each source file."""
        dated_df = archived_df.select(
            "line", parse_filename_date(F.col("file_path")).alias("day")
        )
        dated_df.write.partitionBy("day").text(
            join_path(self.root, LOG_DATA, batch_name)
        )

    def _paths_of(self, day: date, subpath: str = "") -> Iterator[str]:
        directory = join_path(self.root, LOG_DATA) + subpath
        for name, is_dir in entries(self.spark, directory):
            if is_dir:
                period_match = _PERIOD_PATTERN.search(f"{subpath}/{name}")
                is_other_period = period_match and not f"{day:%Y/%m}".startswith(
                    period_match[1]
                )
                if not (
                    is_other_period or name.startswith("day=") and name != f"day={day}"
                ):
                    yield from self._paths_of(day, f"{subpath}/{name}")
            elif (
                name.startswith(str(day))
                if re.match(_DATE_PATTERN, name)
                else subpath.endswith(f"/day={day}")
            ):
                yield join_path(directory, name)


def parse_filename_date(path: Column) -> Column:
    """Parse the date prefix of the filename in `path`, returning null if there is none."""
    return F.regexp_substr(
        F.substring_index(path, "/", -1), F.lit(rf"\A{_DATE_PATTERN}")
    ).try_cast("date")


def _parse_path_date(path: Column) -> Column:
    partition_date = F.regexp_extract(
        F.substring_index(path, "/", -2), rf"\Aday=({_DATE_PATTERN})/", 1
    )
    return F.coalesce(
        parse_filename_date(path), F.nullif(partition_date, F.lit("")).try_cast("date")
    )
