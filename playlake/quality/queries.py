"""Data quality checks and audits for the archive in `data_dir`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playlake.model.plays import songplay_id
from playlake.model.specs import SONGPLAYS, STAR_TABLES
from playlake.model.star import Star
from playlake.quality.gate import build_key_report
from playlake.quality.log_audit import (
    compute_arrival_delays,
    count_delivery_conflicts,
    check_delivery_volumes,
    profile_json_fields,
    find_key_violations,
    reconcile_row_counts,
)
from playlake.quality.profile import profile_columns
from playlake.quality.star_audit import (
    control_totals,
    count_orphans,
    find_record_conflicts,
)
from playlake.sources.archive import read_archive
from playlake.sources.tables import create_scratch_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the key of each star schema table, and the (user, session, timestamp) key of the plays."""
    star = Star.from_archive(spark, data_dir)
    plays = star.plays()
    # The fact table has one row per play, so its ids can be checked without attributes or the catalog join.
    star_dfs = (
        star.songs,
        star.artists,
        star.users,
        star.time,
        plays.withColumn("songplay_id", songplay_id()),
    )
    tables = {spec.name: (df, spec.key) for spec, df in zip(STAR_TABLES, star_dfs)}
    return build_key_report(
        {**tables, "plays": (plays, ("user_id", "sessionid", "ts"))}
    )


def gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that fail a key check, so they can be fixed at the source."""
    return find_key_violations(Star.from_archive(spark, data_dir).plays())


def log_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's delivered row counts by processing outcome."""
    return reconcile_row_counts(read_archive(spark, data_dir, "log_events"))


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's delivery volume with its weekday baseline to detect missing or duplicate files."""
    return check_delivery_volumes(read_archive(spark, data_dir, "log_events"))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that change when a play is redelivered."""
    return count_delivery_conflicts(read_archive(spark, data_dir, "log_events"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of plays to help size the lookback window for reloads."""
    return compute_arrival_delays(read_archive(spark, data_dir, "log_events"))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in the raw log."""
    return profile_json_fields(read_archive(spark, data_dir, "log_lines"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between catalog records that are silently resolved when building the dimensions."""
    return find_record_conflicts(read_archive(spark, data_dir, "song_records"))


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign keys that would be orphaned if the incremental delivery overwrote users and artists."""
    full_star = Star.from_archive(spark, data_dir)
    incremental_star = Star.from_archive(
        spark, data_dir, "song_updates", "log_increment"
    )
    orphan_counts = [
        count_orphans(
            "songplays_users", full_star.plays(), incremental_star.users, "user_id"
        ),
        count_orphans(
            "songplays_artists",
            full_star.demand(),
            incremental_star.artists,
            "artist_id",
            weight="plays",
        ),
        count_orphans(
            "songs_artists", full_star.songs, incremental_star.artists, "artist_id"
        ),
    ]
    return reduce(DataFrame.unionByName, orphan_counts)


def songplays_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplays fact table and compute monthly control totals from the written files."""
    return control_totals(
        create_scratch_table(
            SONGPLAYS, Star.from_archive(spark, data_dir).songplays
        ).read()
    )


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and range for every column of the five star schema tables."""
    star = Star.from_archive(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (profile_columns(spec.name, df) for spec, df in star.tables()),
    )
