"""Queries that run the raw zone readers on files restored from the archived lines in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources.archive import restore_raw_zone
from playlake.sources.quarantine import get_log_quarantine, extract_malformed_lines
from playlake.sources.scratch import make_scratch_path


def scan_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all catalog records from the nested song files, including the backfill."""
    return restore_raw_zone(spark, data_dir, "song_lines", "song_backfill").songs()


def scan_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all events from the nested log files, including the raw text of malformed lines."""
    return restore_raw_zone(spark, data_dir, "log_lines").events()


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed log lines, then read them back and count the occurrences of each."""
    quarantine = get_log_quarantine(spark, make_scratch_path(spark, "lake"))
    quarantine.replace(extract_malformed_lines(scan_log_json(spark, data_dir)))
    return quarantine.read().groupBy("line").agg(F.count("*").alias("copies"))
