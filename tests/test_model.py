"""Test the star schema transformations and key checks on small datasets."""

from datetime import date
from hashlib import sha256

import pytest

from playlake.model.plays import deduplicate_plays
from playlake.model.star import Star
from playlake.quality.gate import QualityGateError, enforce_keys, build_key_report
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import (
    make_event,
    make_events_df,
    make_df,
    to_epoch_ms,
    make_song_record,
    make_song_records_df,
)


@pytest.fixture
def star_of(spark):
    return lambda records=(), events=(): Star(
        make_song_records_df(spark, *records), make_events_df(spark, *events)
    )


def test_songs_are_cleaned_and_deduplicated_without_mixing_records(star_of):
    star = star_of(
        [
            make_song_record(title=" B ", year=0),
            make_song_record(title="C", year=1990, duration=1.0),
            make_song_record(title=None),
            make_song_record(song_id="", title="  ", year=-4),
            make_song_record(song_id=None),
        ]
    )
    assert to_sorted_tuples(star.songs) == [
        ("", "", "A1", None, 215.0),
        ("S1", "B", "A1", None, 215.0),
    ]


def test_artist_deduplication_prefers_record_with_location_and_keeps_its_coordinates(
    star_of,
):
    record_without_location = make_song_record(
        artist_name="Alpha", artist_location="  "
    )
    record_with_location = make_song_record(
        artist_name=" Beta ",
        artist_location=" Cove ",
        artist_latitude=None,
        song_id=None,
    )
    assert to_sorted_tuples(
        star_of([record_without_location, record_with_location]).artists
    ) == [("A1", "Beta", "Cove", None, 10.7)]


def test_plays_are_deduplicated_valid_song_events_with_nonblank_userid(star_of):
    excluded_events = [
        make_event(page="Home"),
        make_event(page="nextsong"),
        make_event(corrupt_record="{"),
    ]
    excluded_events += [make_event(userid=userid) for userid in ("", "  ", None)]
    valid_events = [
        make_event(ts=1),
        make_event(ts=1),
        make_event(ts=2, auth="Logged Out"),
        make_event(ts=3, userid="guest"),
    ]
    plays = star_of(events=excluded_events + valid_events).plays()
    assert to_sorted_tuples(plays.select("ts", "user_id")) == [
        (1, 12),
        (2, 12),
        (3, None),
    ]


def test_deduplicate_plays_selects_same_record_with_column_subset(spark):
    redelivered_event = make_event(
        artist="A", level="paid", file_date=date(2026, 9, 20)
    )
    events = make_events_df(
        spark, make_event(artist="B", level="free"), redelivered_event
    )
    assert (
        deduplicate_plays(events).first().level
        == deduplicate_plays(events, ["level"]).first().level
        == "paid"
    )
    assert (
        deduplicate_plays(events, ["level"], earliest_file_wins=True).first().level
        == "free"
    )


def test_user_dimension_uses_latest_play_including_null_fields(star_of):
    events = [
        make_event(ts=5),
        make_event(ts=9, userid="012", level="paid", lastname=None),
        make_event(ts=None, level="other"),
    ]
    events += [make_event(ts=10, page="Home"), make_event(userid="13", page="Home")]
    assert to_sorted_tuples(star_of(events=events).users) == [
        (12, "Robin", None, "X", "paid")
    ]


def test_time_dimension_has_one_row_per_timestamp_with_iso_week_and_calendar_year(
    star_of,
):
    new_year_ts = to_epoch_ms("2027-01-01T23:15")
    time_df = star_of(
        events=[make_event(ts=new_year_ts), make_event(ts=new_year_ts, userid="13")]
    ).time
    assert to_sorted_tuples(time_df) == [(new_year_ts, 23, 1, 53, 1, 2027, 4)]


def test_song_matching_tolerates_only_case_and_duration_rounding(star_of):
    matching_cases = [
        {},
        {"song": "HARBOUR LIGHTS", "artist": "the tides"},
        {"length": 215.004},
    ]
    nonmatching_cases = [
        {"song": " Harbour Lights"},
        {"length": 215.006},
        {"length": None},
        {"artist": "Tides, The"},
    ]
    records = [
        make_song_record(song_id="S9"),
        make_song_record(),
        make_song_record(song_id="S3", duration=None),
        make_song_record(artist_name="Tides, The"),
    ]
    fact = star_of(
        records,
        [
            make_event(sessionid=n, **overrides)
            for n, overrides in enumerate(matching_cases + nonmatching_cases)
        ],
    ).songplays
    song_ids = [
        song_id for _, song_id in to_sorted_tuples(fact.select("session_id", "song_id"))
    ]
    assert song_ids == ["S1"] * len(matching_cases) + [None] * len(nonmatching_cases)


def test_fact_row_has_deterministic_id_and_partition_columns(star_of):
    ts = make_event()["ts"]
    play_id = sha256(f"12|30|{ts}".encode()).hexdigest()
    expected = (
        play_id,
        ts,
        12,
        "free",
        "S1",
        "A1",
        30,
        "Eastfield",
        "Player/1.0",
        2026,
        9,
    )
    assert to_sorted_tuples(
        star_of([make_song_record()], [make_event()]).songplays
    ) == [expected]


@pytest.mark.parametrize("table", ["songs", "artists", "users", "time", "songplays"])
def test_tables_are_invariant_to_duplicates_row_order_and_partitioning(
    spark, awkward_archive, table
):
    star = Star.from_archive(spark, awkward_archive)
    shuffled_star = Star(
        *(df.union(df).repartition(5) for df in (star.records, star.events))
    )
    assert_same_rows(
        to_sorted_tuples(getattr(shuffled_star, table)),
        to_sorted_tuples(getattr(star, table)),
    )


def test_key_report_counts_null_as_key_value(spark):
    df = make_df(spark, [(1, 1), (1, 2), (None, 3), (None, 4)], "a int, b int")
    tables = {
        "a": (df, ["a"]),
        "ab": (df, ["a", "b"]),
        "b": (df, ["b"]),
        "no": (df.limit(0), ["b"]),
    }
    expected = [
        ("a", 4, 2, 2, "FAIL"),
        ("ab", 4, 0, 2, "FAIL"),
        ("b", 4, 0, 0, "PASS"),
        ("no", 0, 0, 0, "FAIL"),
    ]
    assert to_sorted_tuples(build_key_report(tables)) == expected


def test_quality_gate_reports_all_violations_of_first_failing_table(spark):
    df = make_df(spark, [(None, 1), (None, 2)], "a int, b int")
    with pytest.raises(
        QualityGateError,
        match="second failed its key check: 1 duplicate keys, 2 null keys",
    ) as exc_info:
        enforce_keys(
            {"first": (df, ["b"]), "second": (df, ["a"]), "third": (df.limit(0), ["b"])}
        )
    assert [check.status for check in exc_info.value.checks] == ["PASS", "FAIL"]
