"""Streaming hourly play and listener counts, including events that arrive up to a few days late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.instants import (
    HOUR_MS,
    MONTH_COLUMNS,
    epoch_day,
    month_parts,
    period_start,
    utc_date,
)
from playlake.model.plays import extract_play_events
from playlake.model.specs import PLAY_KEY
from playlake.operators.joins import broadcast_if_small, lookup
from playlake.plans.lake import Lake
from playlake.plans.upserts import append_new_rows, replace_groups
from playlake.sources.schemas import (
    DELIVERED_EVENT_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    columns,
)
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import TableSpec
from playlake.streaming.runner import start

ALLOWED_LATENESS_DAYS = 3

HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    columns(hour_start=TIMESTAMP, plays=LONG, listeners=LONG, year=INT, month=INT),
    key=("hour_start",),
    partition_by=MONTH_COLUMNS,
)
TIMELY_PLAYS = TableSpec(
    "hourly_plays_counted",
    columns(
        ts=LONG,
        sessionid=LONG,
        iteminsession=LONG,
        userid=TEXT,
        user_id=INT,
        hour_start=TIMESTAMP,
        day=INT,
    ),
    key=PLAY_KEY,
    partition_by=("day",),
)
UNTIMELY_PLAYS = TableSpec("untimely_plays", DELIVERED_EVENT_SCHEMA)


def is_timely() -> Column:
    """Return true if `file_date` is 0 to `ALLOWED_LATENESS_DAYS` days after the event date; never null."""
    return (
        F.datediff("file_date", utc_date("start_time"))
        .between(0, ALLOWED_LATENESS_DAYS)
        .eqNullSafe(True)
    )


def count_hours(
    events: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact counts of on-time plays and their distinct listeners in `HOURLY_PLAYS`.

    Lateness is based on each row's file date, so file arrival order does not matter. A watermark would drop rows
    from out-of-order files, so the counted plays are stored in a table partitioned by day instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_hourly_plays(lake, extract_play_events(batch_df).filter(is_timely()))

    return start(
        events.writeStream.foreachBatch(process_batch),
        lake.root,
        HOURLY_PLAYS.name,
        every,
    )


def set_untimely_aside(
    events: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the plays excluded by `count_hours` to `UNTIMELY_PLAYS`."""
    untimely_df = (
        extract_play_events(events)
        .filter(~is_timely())
        .select(*UNTIMELY_PLAYS.schema.names)
    )
    writer = untimely_df.writeStream.format("parquet").option(
        "path", lake.table(UNTIMELY_PLAYS).path
    )
    return start(writer, lake.root, UNTIMELY_PLAYS.name, every)


def _update_hourly_plays(lake: Lake, timely_df: DataFrame) -> None:
    """Append new plays and recompute the affected hours, reading only their day partitions. This is idempotent."""
    enriched_df = timely_df.withColumns(
        {
            "hour_start": period_start("start_time", HOUR_MS),
            "day": epoch_day("start_time"),
        }
    )
    plays_df = checkpoint(enriched_df.select(*TIMELY_PLAYS.schema.names).distinct())
    plays_table = lake.table(TIMELY_PLAYS)
    day_partitions = append_new_rows(plays_table, plays_df)
    hours_df = checkpoint(plays_df.select("hour_start").distinct())
    counts_df = (
        lookup(
            plays_table.read(day_partitions),
            broadcast_if_small(hours_df),
            ["hour_start"],
            "semi",
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )
    replace_groups(
        lake.table(HOURLY_PLAYS),
        *(df.withColumns(month_parts("hour_start")) for df in (hours_df, counts_df))
    )
