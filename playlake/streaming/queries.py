"""Queries that run the streaming jobs to completion on the archive in `data_dir`.

The typed log is replayed in several deliveries, and each job restarts from its checkpoint for
every delivery. Each query returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.model.plays import TRACK_ATTRIBUTES, USER_ATTRIBUTES
from playlake.model.specs import PLAY_KEY, SONGPLAYS, USERS
from playlake.model.star import Star
from playlake.plans.lake import Lake
from playlake.plans.user_changes import read_current_users
from playlake.sources.archive import read_archive, restore_raw_zone
from playlake.sources.files import size_in_bytes
from playlake.streaming.hourly import HOURLY_PLAYS, count_hours, set_untimely_aside
from playlake.streaming.ingest import EVENTS, ingest_events
from playlake.streaming.runner import await_all, replay
from playlake.streaming.spells import (
    DAY_RANGE_COLUMNS,
    LISTENING_SESSIONS,
    maintain_spells,
)
from playlake.streaming.star import maintain_songplays, maintain_users
from playlake.streaming.trending import TRENDING, maintain_trending


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log files in several micro-batches and count the stored and quarantined rows."""
    raw_zone = restore_raw_zone(spark, data_dir, "log_lines")
    lake = Lake.in_scratch(spark)
    await_all(
        ingest_events(
            raw_zone.event_stream(
                bytes_per_batch=size_in_bytes(spark, raw_zone.root) // 2
            ),
            lake,
        )
    )
    stored = (
        lake.table(EVENTS)
        .read()
        .select(F.lit("stored").alias("outcome"), *MONTH_COLUMNS, "page")
    )
    quarantined = lake.quarantine.read().select(F.lit("quarantined").alias("outcome"))
    outcomes = stored.unionByName(quarantined, allowMissingColumns=True)
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("row_count"))


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table from the stream, keeping each play from its earliest delivery date."""
    star = Star.from_archive(spark, data_dir)
    lake = Lake.in_scratch(spark)
    replay(
        star.events,
        lambda events: await_all(
            maintain_songplays(events, lake, star.measured_tracks)
        ),
    )
    return lake.table(SONGPLAYS).read()


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the stream, including the timestamp of each user's latest play."""
    lake = Lake.in_scratch(spark)
    replay(
        _read_projected_log(spark, data_dir, *USER_ATTRIBUTES),
        lambda events: await_all(maintain_users(events, lake)),
    )
    return read_current_users(lake).select(
        *USERS.schema.names, F.col("ts").alias("last_ts")
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time plays and their listeners per hour, routing the other rows to a side table."""
    lake = Lake.in_scratch(spark)
    replay(
        read_archive(spark, data_dir, "log_events"),
        lambda events: await_all(
            count_hours(events, lake), set_untimely_aside(events, lake)
        ),
    )
    return lake.table(HOURLY_PLAYS).read().drop(*MONTH_COLUMNS)


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, corrected for late-arriving plays."""
    lake = Lake.in_scratch(spark)
    replay(
        _read_projected_log(spark, data_dir),
        lambda events: await_all(maintain_spells(events, lake)),
    )
    return lake.table(LISTENING_SESSIONS).read().drop(*DAY_RANGE_COLUMNS)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs by listeners per 24-hour sliding window, corrected for late-arriving plays."""
    lake = Lake.in_scratch(spark)
    tracks = Star.from_archive(spark, data_dir).measured_tracks
    log_events = _read_projected_log(spark, data_dir, *TRACK_ATTRIBUTES)
    replay(
        log_events, lambda events: await_all(maintain_trending(events, lake, tracks))
    )
    return lake.table(TRENDING).read().drop(*MONTH_COLUMNS)


def _read_projected_log(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    """Read all log rows, selecting only the columns needed to identify a play plus the given `attributes`."""
    log_events = read_archive(spark, data_dir, "log_events")
    return log_events.select(
        *PLAY_KEY, "page", "corrupt_record", "file_date", *attributes
    )
