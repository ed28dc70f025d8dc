"""Top songs by distinct listeners over a 24-hour sliding window.

Time is bucketed into slots indexed from the epoch. A window spans consecutive slots and is identified by its first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.instants import (
    HOUR_MS,
    MONTH_COLUMNS,
    epoch_day,
    month_parts,
    period_index,
)
from playlake.functions.keys import all_not_null
from playlake.model.plays import extract_play_events
from playlake.model.songs import match_tracks
from playlake.operators.joins import choose_join_hint, lookup
from playlake.operators.ranking import top_per_key
from playlake.plans.lake import Lake
from playlake.plans.upserts import append_new_rows, replace_groups
from playlake.reports.charts import CHART_SIZE
from playlake.sources.schemas import INT, LONG, TEXT, TIMESTAMP, columns
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import TableSpec
from playlake.streaming.runner import start

SLOT_MS = 6 * HOUR_MS
SLOTS_PER_WINDOW = 4

# Listens deduplicated to one row per slot, song and user.
SONG_LISTENS = TableSpec(
    "trending_hearings",
    columns(slot=LONG, song_id=TEXT, user_id=INT, day=INT),
    key=("slot", "song_id", "user_id"),
    partition_by=("day",),
)
TRENDING = TableSpec(
    "trending_songs",
    columns(
        window_start=TIMESTAMP,
        chart_rank=INT,
        song_id=TEXT,
        listeners=LONG,
        year=INT,
        month=INT,
    ),
    key=("window_start", "chart_rank"),
    partition_by=MONTH_COLUMNS,
)


def maintain_trending(
    events: DataFrame,
    lake: Lake,
    tracks: DataFrame | None = None,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Incrementally update `TRENDING`. Late rows always count and correct the charts of their windows.

    Plays are matched to `tracks`, which defaults to the lake's tracks at query start.
    """
    tracks = lake.tracks() if tracks is None else tracks

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        plays = extract_play_events(batch_df).filter(
            all_not_null("user_id", "start_time")
        )
        update_trending_songs(lake, match_tracks(plays, tracks, "inner"))

    return start(
        events.writeStream.foreachBatch(process_batch), lake.root, TRENDING.name, every
    )


def update_trending_songs(lake: Lake, plays: DataFrame) -> None:
    """Record matched plays and recompute the affected windows' charts, reading only the day partitions they cover."""
    listens_table = lake.table(SONG_LISTENS)
    slotted_plays = plays.withColumns(
        {"slot": period_index("start_time", SLOT_MS), "day": epoch_day("start_time")}
    )
    batch_listens = checkpoint(
        slotted_plays.select(*SONG_LISTENS.schema.names).distinct()
    )
    append_new_rows(listens_table, batch_listens)

    affected_windows = checkpoint(
        _expand_slot_ranges(batch_listens, "slot", -1, "window")
    )
    covered_slots = _expand_slot_ranges(affected_windows, "window", 1, "slot")
    join_hint = choose_join_hint(covered_slots)
    day_partitions = SONG_LISTENS.rows_per_partition(
        covered_slots.withColumn("day", epoch_day(_slot_to_timestamp("slot")))
    )
    counts = _count_listeners_per_window(
        lookup(
            listens_table.read(day_partitions),
            join_hint(covered_slots),
            ["slot"],
            "semi",
        )
    )
    order_by = [F.desc("listeners"), "song_id"]
    charts = top_per_key(
        lookup(counts, join_hint(affected_windows), ["window"], "semi"),
        ["window"],
        order_by,
        CHART_SIZE,
        "chart_rank",
    )
    replace_groups(
        lake.table(TRENDING),
        _with_window_dates(affected_windows),
        _with_window_dates(charts),
    )


def _count_listeners_per_window(listens: DataFrame) -> DataFrame:
    """Count distinct `listeners` per `window` and song.

    A listen counts only in windows that do not contain the user's previous listen to the same song.
    This shuffles each listen once, whereas a distinct count would shuffle it once per window.
    """
    slot = F.col("slot")
    gap = slot - F.lag(slot).over(
        Window.partitionBy("user_id", "song_id").orderBy(slot)
    )
    return (
        listens.withColumn("reach", F.least(gap, F.lit(SLOTS_PER_WINDOW)))
        .filter(F.col("reach") > 0)
        .select(
            "song_id",
            F.explode(F.sequence(slot - F.col("reach") + 1, slot)).alias("window"),
        )
        .groupBy("window", "song_id")
        .agg(F.count("*").alias("listeners"))
    )


def _expand_slot_ranges(
    df: DataFrame, start_col: str, direction: int, output_col: str
) -> DataFrame:
    """Explode each `start_col` into `SLOTS_PER_WINDOW` consecutive indices in `direction`, then deduplicate."""
    slot_range = F.sequence(
        F.col(start_col), F.col(start_col) + direction * (SLOTS_PER_WINDOW - 1)
    )
    return df.select(F.explode(slot_range).alias(output_col)).distinct()


def _slot_to_timestamp(slot_col: str) -> Column:
    return F.timestamp_millis(F.col(slot_col) * SLOT_MS)


def _with_window_dates(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("window_start", _slot_to_timestamp("window"))
        .withColumns(month_parts("window_start"))
        .drop("window")
    )
