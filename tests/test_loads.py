"""Test that incremental jobs are idempotent and modify only the affected data."""

from datetime import date

import pytest

from playlake.model.plays import (
    deduplicate_plays,
    build_songplay_fact,
    build_traced_users,
    with_fact_columns,
)
from playlake.model.songs import build_song_dimension
from playlake.model.specs import (
    SONGPLAYS,
    SONGS,
    SONGPLAYS_WITH_LINEAGE,
    USERS_WITH_LINEAGE,
)
from playlake.plans.compaction import compact_fact
from playlake.plans.erasure import find_dormant_users, erase_users
from playlake.plans.loads import (
    merge_songs,
    merge_users,
    load_day,
    merge_plays,
    rematch_unmatched_plays,
)
from tests.comparing import to_sorted_tuples
from tests.rows import (
    list_parquet_files,
    make_event,
    make_events_df,
    make_df,
    to_epoch_ms,
    make_song_record,
    make_song_records_df,
    make_tracks_df,
)

AUGUST_EVENT = make_event(ts=to_epoch_ms("2026-08-03"), sessionid=8)


def list_august_files(table) -> set[str]:
    return {name for name in list_parquet_files(table.path) if "month=8/" in name}


@pytest.fixture
def traced_fact(spark, lake):
    def write_fact(*events):
        fact = lake.table(SONGPLAYS_WITH_LINEAGE)
        fact.overwrite(
            with_fact_columns(
                deduplicate_plays(make_events_df(spark, *events)),
                make_tracks_df(spark, make_song_record()),
            )
        )
        return fact

    return write_fact


def test_load_day_appends_only_new_plays_to_their_month_partitions(spark, traced_fact):
    fact = traced_fact(AUGUST_EVENT, make_event(), make_event(ts=None))
    day = date(2027, 1, 2)
    files_before = list_parquet_files(fact.path)
    redelivered_events = [
        make_event(level="paid", file_date=day),
        make_event(ts=None, file_date=day),
    ]
    new_events = [
        make_event(userid="012", file_date=day),
        make_event(ts=None, sessionid=None, song="Hum", file_date=day),
    ]
    events = make_events_df(spark, *redelivered_events, *new_events, make_event(ts=1))
    tracks = make_tracks_df(spark, make_song_record())

    assert set(load_day(fact, events, tracks, day)) == {
        (day, 2026, 9, 1, 1, 2),
        (day, None, None, 1, 0, 2),
    }
    files_after = list_parquet_files(fact.path)
    assert files_before < files_after and len(files_after - files_before) == 2
    assert load_day(fact, events, tracks, day) == []
    assert list_parquet_files(fact.path) == files_after


def test_merge_plays_rewrites_only_affected_partitions(spark, lake):
    def make_songplays_df(*events):
        return build_songplay_fact(
            deduplicate_plays(make_events_df(spark, *events)),
            make_tracks_df(spark, make_song_record()),
        )

    fact = lake.table(SONGPLAYS)
    fact.overwrite(
        make_songplays_df(AUGUST_EVENT, make_event(), make_event(sessionid=None, ts=44))
    )
    august_files = list_august_files(fact)
    # The last play has the same ID as the stored play with a null session ID, but belongs to a different partition.
    source_df = make_songplays_df(
        AUGUST_EVENT,
        make_event(level=None),
        make_event(sessionid=31),
        make_event(sessionid=44, ts=None),
    )

    assert to_sorted_tuples(merge_plays(fact, source_df).select("change_type")) == [
        ("inserted",),
        ("moved",),
        ("updated",),
    ]
    expected = [(30, None, 9), (31, "free", 9), (44, "free", None), (8, "free", 8)]
    assert (
        to_sorted_tuples(fact.read().select("session_id", "level", "month")) == expected
    )
    assert list_august_files(fact) == august_files

    files_after_merge = list_parquet_files(fact.path)
    assert merge_plays(fact, source_df).count() == 0
    assert list_parquet_files(fact.path) == files_after_merge


def test_merge_users_updates_only_on_strictly_later_play(spark, lake):
    users = lake.table(USERS_WITH_LINEAGE)
    users.overwrite(
        build_traced_users(
            make_events_df(spark, *(make_event(userid=user, ts=50) for user in "1234"))
        )
    )
    overrides_by_user = {
        "1": {"ts": 49},
        "2": {"ts": 50},
        "3": {"ts": 50, "iteminsession": 1},
        "4": {"ts": None},
        "5": {},
    }
    incoming_events = make_events_df(
        spark,
        *(
            make_event(userid=user, level="paid", **overrides)
            for user, overrides in overrides_by_user.items()
        )
    )

    assert to_sorted_tuples(
        merge_users(users, build_traced_users(incoming_events))
    ) == [(3, "updated"), (5, "inserted")]
    assert to_sorted_tuples(
        users.read().filter("level = 'paid'").select("user_id")
    ) == [(3,), (5,)]
    assert merge_users(users, build_traced_users(incoming_events)).count() == 0


def test_merge_songs_removes_stale_row_when_year_changes(spark, lake):
    songs = lake.table(SONGS)
    songs.overwrite(
        build_song_dimension(
            make_song_records_df(
                spark, make_song_record(year=0), make_song_record(song_id="S2")
            )
        )
    )
    source_df = make_song_records_df(
        spark, make_song_record(year=2005), make_song_record(song_id="S2")
    )

    assert to_sorted_tuples(merge_songs(songs, source_df)) == [("S1", "moved")]
    assert to_sorted_tuples(
        spark.read.parquet(songs.path).select("song_id", "year")
    ) == [("S1", 2005), ("S2", 1998)]
    assert merge_songs(songs, source_df).count() == 0


def test_erasure_preserves_other_users_partitions_and_lineage_columns(
    spark, lake, traced_fact
):
    fact = traced_fact(
        AUGUST_EVENT,
        make_event(),
        make_event(userid="13"),
        make_event(userid="013", ts=None),
        make_event(userid="guest"),
    )
    august_files = list_august_files(fact)
    erase_users(make_df(spark, [(13,), (None,)], "user_id int"), lake.table(SONGPLAYS))
    assert to_sorted_tuples(fact.read().select("userid", "month")) == [
        ("12", 8),
        ("12", 9),
        ("guest", 9),
    ]
    assert list_august_files(fact) == august_files


def test_rematch_backfills_unmatched_plays_and_preserves_existing_matches(
    spark, traced_fact
):
    fact = traced_fact(
        AUGUST_EVENT,
        make_event(song="Undertow"),
        make_event(song="Hum", iteminsession=1),
    )
    august_files = list_august_files(fact)
    tracks = make_tracks_df(
        spark,
        make_song_record(song_id="S0"),
        make_song_record(song_id="S2", title="Undertow"),
    )

    assert to_sorted_tuples(
        rematch_unmatched_plays(fact, tracks).select("song_id")
    ) == [("S2",)]
    expected = [("Harbour Lights", "S1"), ("Hum", None), ("Undertow", "S2")]
    assert to_sorted_tuples(fact.read().select("song", "song_id")) == expected
    assert list_august_files(fact) == august_files
    assert rematch_unmatched_plays(fact, tracks).count() == 0


def test_insert_only_merge_preserves_existing_partition_files(spark, lake):
    fact = lake.table(SONGPLAYS)
    tracks = make_tracks_df(spark, make_song_record())
    existing_plays, new_plays = (
        deduplicate_plays(
            make_events_df(spark, {**AUGUST_EVENT, "sessionid": session_id})
        )
        for session_id in (1, 2)
    )
    fact.overwrite(build_songplay_fact(existing_plays, tracks))
    files_before = list_parquet_files(fact.path)
    merge_plays(fact, build_songplay_fact(new_plays, tracks))
    assert files_before < list_parquet_files(fact.path) and fact.read().count() == 2


def test_user_is_dormant_without_timestamped_play_since_cutoff(traced_fact):
    cutoff = to_epoch_ms("2026-10-01")
    timestamps_by_user = {
        "1": [cutoff - 1],
        "2": [cutoff - 1, cutoff],
        "3": [None],
        "4": [None, cutoff],
        "guest": [0],
    }
    fact = traced_fact(
        *(
            make_event(userid=user, ts=ts)
            for user, timestamps in timestamps_by_user.items()
            for ts in timestamps
        )
    )
    assert to_sorted_tuples(find_dormant_users(fact.read(), date(2026, 10, 1))) == [
        (1,),
        (3,),
    ]


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(lake, traced_fact):
    fact = traced_fact(AUGUST_EVENT, make_event(), make_event(sessionid=31, song="Hum"))
    fact.append(fact.read([(2026, 9)]).filter("song_id IS NOT NULL"))
    assert to_sorted_tuples(compact_fact(fact)) == [
        (2026, 8, 1, 1, 1, 1, 1),
        (2026, 9, 3, 2, 2, 2, 1),
    ]
    assert len(list_parquet_files(lake.root)) == 2
