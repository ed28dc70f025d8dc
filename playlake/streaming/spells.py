"""Sessionization of each user's plays, starting a new session after more than 30 minutes of inactivity."""

from bisect import bisect, bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.instants import MINUTE_MS, epoch_day, period_index
from playlake.functions.keys import all_not_null
from playlake.model.plays import deduplicate_plays
from playlake.model.specs import PLAY_KEY
from playlake.operators.joins import lookup
from playlake.plans.lake import Lake
from playlake.plans.upserts import apply_row_changes, find_new_rows
from playlake.sources.schemas import INT, LONG, TEXT, TIMESTAMP, columns
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import TableSpec
from playlake.streaming.runner import start

SESSION_GAP_MS = 30 * MINUTE_MS

# The first and last day on which a play could merge into the session. Each batch uses them to prune partitions.
DAY_RANGE_COLUMNS = ("first_day", "last_day")

LISTENING_SESSIONS = TableSpec(
    "listening_spells",
    columns(
        user_id=INT,
        first_start=TIMESTAMP,
        last_start=TIMESTAMP,
        plays=LONG,
        first_day=INT,
        last_day=INT,
    ),
    key=("user_id", "first_start"),
    partition_by=DAY_RANGE_COLUMNS,
)
PROCESSED_PLAYS = TableSpec(
    "listening_spells_counted",
    columns(ts=LONG, sessionid=LONG, iteminsession=LONG, userid=TEXT, day=INT),
    key=PLAY_KEY,
    partition_by=("day",),
)


def maintain_spells(
    events: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `LISTENING_SESSIONS`. Late plays always count and may merge two stored sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_sessions(
            lake,
            deduplicate_plays(batch_df, ()).filter(
                all_not_null("user_id", "start_time")
            ),
            f"batch {batch_id}",
        )

    return start(
        events.writeStream.foreachBatch(process_batch),
        lake.root,
        LISTENING_SESSIONS.name,
        every,
    )


def update_sessions(lake: Lake, plays: DataFrame, commit_label: str) -> None:
    """Merge unprocessed plays into adjacent sessions, then mark them as processed.

    `commit_label` is committed with the sessions, so a replay after a failure between the two writes
    does not double-count the plays.
    """
    sessions_table = lake.table(LISTENING_SESSIONS)
    processed_table = lake.table(PROCESSED_PLAYS)
    new_plays = checkpoint(
        find_new_rows(processed_table, plays.withColumn("day", epoch_day("start_time")))
    )
    if sessions_table.recover() != commit_label:
        days = sorted(day for (day,) in PROCESSED_PLAYS.rows_per_partition(new_plays))
        affected_partitions = [
            bounds
            for bounds in sessions_table.partitions()
            if bisect_left(days, bounds[0]) < bisect(days, bounds[1])
        ]
        adjacent_sessions = checkpoint(
            _find_adjacent_sessions(sessions_table.read(affected_partitions), new_plays)
        )
        single_play_sessions = new_plays.selectExpr(
            "user_id",
            "start_time AS first_start",
            "start_time AS last_start",
            "1L AS plays",
        )
        merged_sessions = merge_sessions(
            single_play_sessions.unionByName(adjacent_sessions.drop(*DAY_RANGE_COLUMNS))
        )
        apply_row_changes(
            sessions_table,
            adjacent_sessions,
            checkpoint(_with_day_range(merged_sessions)),
            commit_label,
        )
    processed_table.append(new_plays)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most `SESSION_GAP_MS` apart.

    Sessions that start in the same 30-minute bucket always merge. Pre-aggregating them limits the
    window function's input to 48 rows per user per day, even for heavily skewed users.
    """
    aggregations = [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("plays").alias("plays"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("first_start")
    previous_end = F.max("last_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("user_id", period_index("first_start", SESSION_GAP_MS))
        .agg(*aggregations)
        .withColumn(
            "after_pause",
            F.unix_millis("first_start") - F.unix_millis(previous_end) > SESSION_GAP_MS,
        )
        .withColumn("pauses", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "pauses")
        .agg(*aggregations)
        .drop("pauses")
    )


def _with_day_range(sessions: DataFrame) -> DataFrame:
    bounds_ms = (
        F.unix_millis("first_start") - SESSION_GAP_MS,
        F.unix_millis("last_start") + SESSION_GAP_MS,
    )
    return sessions.withColumns(
        {
            name: epoch_day(F.timestamp_millis(bound))
            for name, bound in zip(DAY_RANGE_COLUMNS, bounds_ms)
        }
    )


def _find_adjacent_sessions(sessions: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the sessions within `SESSION_GAP_MS` of the time range of their user's new plays on any day."""
    start_ms = F.unix_millis("start_time")
    daily_ranges = plays.groupBy("user_id", "day").agg(
        F.min(start_ms).alias("since"), F.max(start_ms).alias("until")
    )
    return (
        lookup(
            sessions.withColumn("day", F.explode(F.sequence(*DAY_RANGE_COLUMNS))),
            daily_ranges,
            ["user_id", "day"],
            "inner",
        )
        .filter(F.unix_millis("last_start") >= F.col("since") - SESSION_GAP_MS)
        .filter(F.unix_millis("first_start") <= F.col("until") + SESSION_GAP_MS)
        .select(*sessions.columns)
        .distinct()
    )
