"""Tests that streams recover from crashes between or during writes without losing or duplicating rows."""

from collections import defaultdict
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.functions.instants import HOUR_MS, MINUTE_MS
from playlake.model.specs import SONGPLAYS, USERS
from playlake.plans.user_changes import (
    USER_CHANGES,
    read_current_users,
    compact_user_changes,
)
from playlake.sources import files
from playlake.sources.quarantine import Quarantine
from playlake.sources.raw_zone import RawZone
from playlake.sources.schemas import DELIVERED_EVENT_SCHEMA
from playlake.sources.scratch import StagingArea
from playlake.sources.tables import ParquetTable
from playlake.streaming.hourly import (
    HOURLY_PLAYS,
    UNTIMELY_PLAYS,
    count_hours,
    set_untimely_aside,
)
from playlake.streaming.ingest import EVENTS, ingest_events
from playlake.streaming.runner import await_all
from playlake.streaming.spells import LISTENING_SESSIONS, maintain_spells
from playlake.streaming.star import maintain_songplays, maintain_users
from playlake.streaming.trending import SONG_LISTENS, TRENDING, maintain_trending
from tests.archives import TRUNCATED_LINE
from tests.comparing import to_sorted_tuples
from tests.executions import executed_plans
from tests.faults import crash_at
from tests.rows import (
    make_arrow_table,
    list_parquet_files,
    make_event,
    make_event_json,
    to_epoch_ms,
    make_song_record,
    make_tracks_df,
    write_lines,
)

NOON = to_epoch_ms("2026-09-14T12:00")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an event file to the input directory and returns a stream over that directory."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def write_events(*events):
        pq.write_table(
            make_arrow_table(list(events), DELIVERED_EVENT_SCHEMA),
            input_dir / f"{next(file_counter)}.parquet",
        )
        return spark.readStream.schema(DELIVERED_EVENT_SCHEMA).parquet(str(input_dir))

    return write_events


@pytest.fixture
def files_read(monkeypatch):
    """Track the files read so far, keyed by table name."""
    files_by_table = defaultdict(set)
    original_read = ParquetTable.read

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        files_by_table[table.spec.name].update(df.inputFiles())
        return df

    monkeypatch.setattr(ParquetTable, "read", read_spy)
    return files_by_table


def test_ingest_recovers_from_crash_between_sinks(spark, raw, lake):
    event_stream = RawZone(spark, str(raw)).event_stream()
    with crash_at(Quarantine, "add_part"):
        await_all(ingest_events(event_stream, lake))
    write_lines(
        raw / "log_data/late/more.json",
        make_event_json(),
        make_event_json(ts=None),
        TRUNCATED_LINE,
    )
    for _ in range(2):
        await_all(ingest_events(event_stream, lake))
    assert to_sorted_tuples(lake.table(EVENTS).read().groupBy("month").count()) == [
        (10, 2),
        (9, 4),
        (None, 1),
    ]
    assert to_sorted_tuples(lake.quarantine.read()) == [(TRUNCATED_LINE,)] * 2
    assert {
        path.count("/") for path in list_parquet_files(lake.table(EVENTS).path)
    } == {2}


def test_songplays_keeps_first_arrival_of_each_play(spark, lake, deliver):
    tracks_df = make_tracks_df(spark, make_song_record())
    await_all(
        maintain_songplays(
            deliver(make_event(level="paid"), make_event(ts=None, sessionid=31)),
            lake,
            tracks_df,
        )
    )
    years_later = date(2030, 1, 1)
    event_stream = deliver(
        *(
            make_event(file_date=years_later, **key)
            for key in ({}, {"ts": None, "sessionid": 31}, {"ts": 0})
        )
    )
    with crash_at(ParquetTable, "append"):
        await_all(maintain_songplays(event_stream, lake, tracks_df))
    await_all(maintain_songplays(event_stream, lake, tracks_df))
    songplays_df = lake.table(SONGPLAYS).read().select("year", "level", "song_id")
    assert to_sorted_tuples(songplays_df) == [
        (1970, "free", "S1"),
        (2026, "paid", "S1"),
        (None, "free", "S1"),
    ]


def test_first_songplays_batch_is_scanned_once(spark, lake, deliver):
    tracks_df = F.broadcast(make_tracks_df(spark, make_song_record()))
    with executed_plans(spark) as plans:
        await_all(
            maintain_songplays(deliver(make_event(), make_event()), lake, tracks_df)
        )
    assert sum(plan.count(") Scan parquet") for plan in plans) == 1
    assert to_sorted_tuples(lake.table(SONGPLAYS).read().select("song_id")) == [("S1",)]


def test_batch_stages_only_keys_in_existing_month_partitions(
    spark, lake, deliver, monkeypatch
):
    tracks_df = make_tracks_df(spark, make_song_record())
    original_stage = StagingArea.__call__
    staged_rows = []
    await_all(maintain_songplays(deliver(make_event(ts=NOON)), lake, tracks_df))

    def stage_spy(staging_area, df):
        staged_rows.extend(to_sorted_tuples(df))
        return original_stage(staging_area, df)

    monkeypatch.setattr(StagingArea, "__call__", stage_spy)
    await_all(
        maintain_songplays(
            deliver(make_event(ts=NOON), make_event(ts=to_epoch_ms("2026-10-01"))),
            lake,
            tracks_df,
        )
    )
    assert staged_rows == [(NOON, 30, 0, "12", 2026, 9)]
    assert to_sorted_tuples(lake.table(SONGPLAYS).read().select("month")) == [
        (10,),
        (9,),
    ]


@pytest.mark.parametrize("hint", [F.broadcast, lambda df: df])
def test_songplays_deduplicates_null_and_invalid_keys_across_batches(
    spark, lake, deliver, hint
):
    invalid_fields = [
        {"ts": None},
        {"ts": 2**62},
        {"sessionid": None},
        {"iteminsession": None},
        {"userid": "x", "song": None},
    ]
    originals, duplicates = (
        [make_event(level=level, **overrides) for overrides in invalid_fields] * 2
        for level in ("paid", "free")
    )
    for batch in (
        [make_event(page="Home")],
        originals,
        [],
        [*duplicates, make_event(ts=None, sessionid=None)],
    ):
        await_all(
            maintain_songplays(
                deliver(*batch), lake, hint(make_tracks_df(spark, make_song_record()))
            )
        )
    assert to_sorted_tuples(lake.table(SONGPLAYS).read().groupBy("level").count()) == [
        ("free", 1),
        ("paid", 5),
    ]


def test_late_event_does_not_overwrite_newer_user_record(lake, deliver):
    await_all(maintain_users(deliver(make_event(ts=9, level="paid")), lake))
    event_stream = deliver(
        make_event(ts=3), make_event(userid="13"), make_event(userid="guest")
    )
    with crash_at(ParquetTable, "_publish"):
        await_all(maintain_users(event_stream, lake))
    await_all(maintain_users(event_stream, lake))
    assert to_sorted_tuples(lake.table(USERS).read().select("user_id", "level")) == [
        (12, "paid"),
        (13, "free"),
    ]


def test_small_batch_does_not_rewrite_large_users_table(lake, deliver):
    await_all(
        maintain_users(
            deliver(
                *(
                    make_event(userid=str(user_id), ts=user_id)
                    for user_id in range(5_000)
                )
            ),
            lake,
        )
    )
    users_table = lake.table(USERS)
    files_before = list_parquet_files(lake.table(USERS).path)
    await_all(maintain_users(deliver(make_event(userid="7", level="paid")), lake))
    assert list_parquet_files(users_table.path) == files_before
    assert to_sorted_tuples(read_current_users(lake).groupBy("level").count()) == [
        ("free", 4_999),
        ("paid", 1),
    ]
    compact_user_changes(lake)
    assert to_sorted_tuples(users_table.read().groupBy("level").count()) == [
        ("free", 4_999),
        ("paid", 1),
    ]
    assert lake.table(USER_CHANGES).read().isEmpty()


def test_hourly_counts_include_out_of_order_files(lake, deliver):
    for day in (20, 21, 14):
        await_all(
            count_hours(
                deliver(
                    make_event(
                        ts=to_epoch_ms(f"2026-09-{day}"), file_date=date(2026, 9, day)
                    )
                ),
                lake,
            )
        )
    assert (
        to_sorted_tuples(lake.table(HOURLY_PLAYS).read().select("plays")) == [(1,)] * 3
    )


def test_hourly_counts_allow_three_days_of_lateness_and_exclude_invalid_timestamps(
    lake, deliver
):
    def process_batch(*events):
        event_stream = deliver(*events)
        await_all(
            count_hours(event_stream, lake), set_untimely_aside(event_stream, lake)
        )

    midnight = to_epoch_ms("2026-09-14")
    third_day = date(2026, 9, 17)
    latest_hour = to_epoch_ms("2026-09-17T23:00")
    process_batch(
        make_event(ts=midnight),
        make_event(ts=to_epoch_ms("2039-01-01")),
        make_event(ts=None),
    )
    process_batch(make_event(ts=latest_hour + HOUR_MS - 1, file_date=third_day))
    process_batch(
        *(
            make_event(ts=midnight, userid=user_id, file_date=third_day)
            for user_id in ("12", "012", "guest")
        ),
        make_event(ts=midnight, userid="13", file_date=date(2026, 9, 18)),
    )
    assert to_sorted_tuples(lake.table(HOURLY_PLAYS).read().drop("year", "month")) == [
        (midnight, 3, 1),
        (latest_hour, 1, 1),
    ]
    assert lake.table(UNTIMELY_PLAYS).read().count() == 3


@pytest.mark.parametrize("step", [(files, "write_note"), (ParquetTable, "_publish")])
def test_replayed_batch_increments_hourly_counts_once(lake, deliver, step):
    await_all(count_hours(deliver(make_event(ts=NOON)), lake))
    event_stream = deliver(
        make_event(ts=NOON),
        make_event(ts=NOON + 1),
        *[make_event(ts=NOON, userid="13")] * 3,
    )
    with crash_at(*step):
        await_all(count_hours(event_stream, lake))
    await_all(count_hours(event_stream, lake))
    await_all(count_hours(deliver(make_event(ts=NOON + 1)), lake))
    assert to_sorted_tuples(lake.table(HOURLY_PLAYS).read().drop("year", "month")) == [
        (NOON, 3, 2)
    ]


def test_batch_reads_only_adjacent_sessions_across_month_boundary(
    lake, deliver, files_read
):
    october_start = to_epoch_ms("2026-10-01")
    timestamps = [
        to_epoch_ms(f"2026-{day}T12:00") for day in ("08-03", "09-29", "09-30", "10-02")
    ]
    await_all(
        maintain_spells(
            deliver(
                *(make_event(ts=ts) for ts in (*timestamps, october_start - MINUTE_MS))
            ),
            lake,
        )
    )
    await_all(maintain_spells(deliver(make_event(ts=october_start + MINUTE_MS)), lake))
    assert len(files_read[LISTENING_SESSIONS.name]) == 1
    assert to_sorted_tuples(lake.table(LISTENING_SESSIONS).read().select("plays")) == [
        (1,)
    ] * 4 + [(2,)]


def test_duplicate_listen_is_stored_once_and_reads_only_adjacent_days(
    spark, lake, deliver, files_read
):
    tracks_df = make_tracks_df(spark, make_song_record())
    plays = [
        make_event(ts=to_epoch_ms(f"2026-09-{day}T12:00")) for day in range(10, 20)
    ]
    await_all(maintain_trending(deliver(*plays), lake, tracks_df))
    files_read.clear()
    await_all(maintain_trending(deliver(plays[5]), lake, tracks_df))
    assert len(files_read[SONG_LISTENS.name]) == 3
    assert lake.table(SONG_LISTENS).read().count() == 10


def test_outlier_timestamp_does_not_rewrite_intervening_sessions(lake, deliver):
    await_all(maintain_spells(deliver(make_event(ts=to_epoch_ms("2026-08-03"))), lake))
    august_files = list_parquet_files(lake.table(LISTENING_SESSIONS).path)
    await_all(
        maintain_spells(
            deliver(make_event(ts=to_epoch_ms("2004-01-01")), make_event(ts=NOON)), lake
        )
    )
    assert august_files < list_parquet_files(lake.table(LISTENING_SESSIONS).path)


@pytest.mark.parametrize(
    "step",
    [(files, "write_note"), (ParquetTable, "_publish"), (ParquetTable, "append")],
)
def test_late_play_merges_two_sessions_exactly_once(lake, deliver, step):
    def after_noon(minutes: int, extra_ms: int = 0) -> int:
        return NOON + minutes * MINUTE_MS + extra_ms

    await_all(
        maintain_spells(
            deliver(
                make_event(ts=after_noon(0)),
                make_event(ts=after_noon(60)),
                make_event(ts=after_noon(90, 1)),
            ),
            lake,
        )
    )
    event_stream = deliver(make_event(ts=after_noon(30)), make_event(ts=after_noon(0)))
    with crash_at(*step):
        await_all(maintain_spells(event_stream, lake))
    await_all(maintain_spells(event_stream, lake))
    sessions_df = (
        lake.table(LISTENING_SESSIONS)
        .read()
        .select("first_start", "last_start", "plays")
    )
    assert to_sorted_tuples(sessions_df) == [
        (after_noon(0), after_noon(60), 3),
        (after_noon(90, 1), after_noon(90, 1), 1),
    ]


def test_late_listens_update_trending_ranks_across_month_boundary(spark, lake, deliver):
    titles = "abcdefghijk"
    tracks_df = make_tracks_df(
        spark, *(make_song_record(song_id=title, title=title) for title in titles)
    )
    october_start = to_epoch_ms("2026-10-01")
    await_all(
        maintain_trending(
            deliver(*(make_event(ts=october_start, song=title) for title in titles)),
            lake,
            tracks_df,
        )
    )
    event_stream = deliver(
        make_event(ts=october_start - 1, song="k", userid="13"),
        make_event(ts=october_start, song="a"),
    )
    with crash_at(ParquetTable, "rewrite"):
        await_all(maintain_trending(event_stream, lake, tracks_df))
    await_all(maintain_trending(event_stream, lake, tracks_df))

    trending_df = lake.table(TRENDING).read()
    top_songs = [(-24, "k", 1), (-18, "k", 2), (-12, "k", 2), (-6, "k", 2), (0, "a", 1)]
    expected = [
        (october_start + hours * HOUR_MS, song_id, listeners)
        for hours, song_id, listeners in top_songs
    ]
    assert (
        to_sorted_tuples(
            trending_df.filter("chart_rank = 1").select(
                "window_start", "song_id", "listeners"
            )
        )
        == expected
    )
    assert trending_df.count() == 41
