"""Quarantine malformed log lines as plain text for inspection and replay."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources import files
from playlake.sources.json_lines import LINE_READER_OPTIONS
from playlake.sources.literals import create_literal_df
from playlake.sources.raw_zone import LOG_DATA
from playlake.sources.schemas import TEXT, columns


def extract_malformed_lines(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the raw text of each malformed event as `line`, along with `extra_cols`. Duplicates are preserved."""
    return events_df.select(F.col("corrupt_record").alias("line"), *extra_cols).filter(
        F.col("line").isNotNull()
    )


@dataclass(frozen=True)
class Quarantine:
    """A store of malformed lines, kept in text files at any depth under `path`."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read every quarantined `line`, or return an empty DataFrame if nothing has been written."""
        if not files.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], columns(line=TEXT))
        return (
            self.spark.read.options(**LINE_READER_OPTIONS).text(self.path).toDF("line")
        )

    def replace(self, lines_df: DataFrame) -> None:
        """Overwrite the quarantine with `lines_df`, even if empty, so that it reflects the latest run."""
        lines_df.select("line").hint("rebalance").write.mode("overwrite").text(
            self.path
        )

    def replace_by_day(self, lines_df: DataFrame) -> None:
        """Like `replace`, but partition by `file_date` so that a later `add_day` does not duplicate a day."""
        dated_df = lines_df.select("line", F.col("file_date").alias("day")).hint(
            "rebalance", "day"
        )
        dated_df.write.partitionBy("day").option(
            "partitionOverwriteMode", "static"
        ).mode("overwrite").text(self.path)

    def add_day(self, lines_df: DataFrame, day: date) -> None:
        """Overwrite the partition for `day` with `lines_df`."""
        self.add_part(lines_df, f"day={day}")

    def add_part(self, lines_df: DataFrame, subdir: str) -> None:
        """Write the lines of one day or micro-batch to `subdir`. A retry overwrites the previous attempt."""
        Quarantine(self.spark, files.join_path(self.path, subdir)).replace(lines_df)


def get_log_quarantine(spark: SparkSession, root: str) -> Quarantine:
    """Return the log quarantine of the lake at `root`. The leading underscore hides it from table readers."""
    return Quarantine(spark, files.join_path(root, "_quarantine", LOG_DATA))
