"""Test each audit and matching job on small synthetic inputs against hand-computed results."""

from datetime import date, timedelta

from playlake.model.specs import USERS
from playlake.quality.comparison import find_mismatched_keys
from playlake.quality.profile import profile_columns
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import make_df, make_song_record
from tests.worked import CATALOG, at, make_play_event, make_play_id

DAY = date(2026, 9, 14)
NEXT_DAY = date(2026, 9, 15)


def test_row_accounting_counts_each_row_under_first_applicable_reason(expect):
    dropped = [
        make_play_event("", "q", page="Home", corrupt_record="{"),
        make_play_event("", "q", page=None),
        make_play_event(" ", "q"),
    ]
    events = [
        *dropped,
        make_play_event(1, "q"),
        make_play_event(1, "q"),
        make_play_event(1, "q", file_date=NEXT_DAY),
    ]
    expect(
        "log_row_accounting",
        events,
        [(DAY, 5, 1, 1, 1, 1, 1), (NEXT_DAY, 1, 0, 0, 0, 1, 0)],
    )


def test_volume_check_flags_anomalies_and_reports_unknown_without_history(expect):
    second_week = [(20, "high"), (5, "low"), (0, "missing"), (12, "ok"), (8, "ok")]
    daily_stats = [(10, None, "unknown")] * 7 + [
        (row_count, 10.0, verdict) for row_count, verdict in second_week
    ]
    expected = [
        (DAY + timedelta(offset), *stats) for offset, stats in enumerate(daily_stats)
    ]
    events = [
        make_play_event(1, "q", file_date=day)
        for day, row_count, *_ in expected
        for _ in range(row_count)
    ]
    expect("delivery_volume_check", events, expected)


def test_redelivery_field_conflicts_are_counted_per_play(expect):
    events = [
        make_play_event(1, "q"),
        make_play_event(1, "q", level=None),
        make_play_event(1, "q", level="paid"),
        make_play_event(2, "q"),
        make_play_event(2, "q"),
        make_play_event(3, "q"),
    ]
    expect("redelivery_conflicts", events, [("level", 2, 1)])


def test_late_arrival_profile_uses_first_delivery(expect):
    events = [
        make_play_event(1, "q"),
        make_play_event(1, "q", file_date=NEXT_DAY),
        make_play_event(2, "q"),
        make_play_event(3, "q", "08-31"),
        make_play_event(4, "q", "09-15"),
    ]
    expect(
        "late_arrival_profile",
        [*events, make_play_event(5, "q", None)],
        [(-1, 1, 0, 0.25), (0, 2, 0, 0.75), (14, 1, 1, 1.0)],
    )


def test_reports_key_violations_and_failed_quality_checks(expect):
    events = [
        make_play_event(1, "q"),
        make_play_event("01", "q"),
        make_play_event(2, "q"),
        make_play_event(2, "q"),
        make_play_event("guest", "q", None),
    ]
    duplicate_id_rows = [
        (user, 1, 0, at("09-14"), "shared_songplay_id", make_play_id(1, 1, at("09-14")))
        for user in ("1", "01")
    ]
    null_key_rows = [
        ("guest", 1, 0, None, violation, make_play_id(1))
        for violation in ("null_user_id", "null_start_time")
    ]
    expect("gate_offenders", events, duplicate_id_rows + null_key_rows)
    failed = [
        ("users", 3, 0, 1),
        ("time", 2, 0, 1),
        ("songplays", 4, 1, 0),
        ("plays", 4, 1, 1),
    ]
    passed = [("songs", 4, 0, 0, "PASS"), ("artists", 3, 0, 0, "PASS")]
    expect("quality_report", events, passed + [(*row, "FAIL") for row in failed])


def test_schema_drift_lists_each_observed_type_per_field(expect):
    lines = [
        ("b", '{"ts": 1, "Ts": {}}'),
        ("a", '{"ts": "1"}'),
        ("c", '{"ts": 2.5}'),
        ("a", '[{"ts": 1}]'),
        ("a", "{"),
    ]
    expected = [
        ("ts", "number", 2, True, "b"),
        ("ts", "string", 1, True, "a"),
        ("Ts", "object", 1, False, "b"),
    ]
    numbered_lines = [
        (path, line_no, line) for line_no, (path, line) in enumerate(lines)
    ]
    expect("log_schema_drift", [], expected, log_lines=numbered_lines)


def test_catalog_conflicts_compare_cleaned_values(expect):
    records = [
        make_song_record(),
        make_song_record(),
        make_song_record(
            title=" Harbour Lights ", year=0, duration=216.0, artist_name="the tides"
        ),
    ]
    expected = [("song", "S1", "duration", 2, 3), ("artist", "A1", "name", 2, 3)]
    expect("catalog_conflicts", [], expected, song_records=records)


def test_null_foreign_keys_are_not_orphans(expect):
    events = [
        make_play_event(1, "x1"),
        make_play_event(1, "x2", "09-15"),
        make_play_event(2, "y1"),
        make_play_event("guest", "q"),
    ]
    expected = [
        ("songplays_users", 3, 2, 1),
        ("songplays_artists", 3, 2, 1),
        ("songs_artists", 4, 3, 2),
    ]
    expect(
        "star_orphan_keys",
        events,
        expected,
        log_increment=[make_play_event(2, "q")],
        song_updates=[CATALOG[2]],
    )


def test_control_totals_sum_id_prefixes(expect):
    id_prefixes = [
        int(make_play_id(*parts)[:6], 16)
        for parts in ((1, 1, at("09-14")), (2, 1, at("09-14")), (1,))
    ]
    expected = [
        (2026, 9, 2, 2, 2, 2, 1, id_prefixes[0] + id_prefixes[1]),
        (None, None, 1, 0, 0, 0, 0, id_prefixes[2]),
    ]
    expect(
        "songplays_control_totals",
        [
            make_play_event(1, "x1"),
            make_play_event(2, "x2"),
            make_play_event("guest", "q", None),
        ],
        expected,
    )


def test_find_mismatched_keys_compares_rows_as_multisets(spark):
    def make_users_df(*rows):
        return make_df(
            spark,
            [(user, first, last, None, "free") for user, first, last in rows],
            USERS.schema,
        )

    left = make_users_df(
        (1, "a", None),
        (2, "a", None),
        (3, "a", "b"),
        (4, "a", "b"),
        (None, "a", "b"),
        (None, "b", "a"),
    )
    duplicates = [(3, "a", "b")] * 2
    right = make_users_df(
        (1, "a", None),
        (2, "b", "b"),
        *duplicates,
        (5, "a", "b"),
        (None, "a", "a"),
        (None, "b", "b")
    )
    expected = [("2", 1, 1, "first_name,last_name"), ("3", 1, 2, ""), (None, 2, 2, "")]
    expected += [("4", 1, 0, None), ("5", 0, 1, None)]
    assert_same_rows(
        to_sorted_tuples(find_mismatched_keys(USERS, left, right)),
        [("users", *row) for row in expected],
    )


def test_profile_counts_empty_strings_and_nan_as_non_null_and_distinguishes_large_integers(
    spark,
):
    nan, large_int = float("nan"), 2**60
    rows = [
        ("", 0.0, large_int, None),
        ("é🎵", -0.0, large_int + 1, None),
        ("", nan, None, None),
        (None, nan, None, None),
    ]
    expected = [
        ("t", "text", 4, 1, 2, 2, 0.0, 2.0),
        ("t", "real", 4, 0, 2, 2, 0.0, nan),
        ("t", "whole", 4, 2, 2, 1, float(large_int), float(large_int)),
        ("t", "count", 4, 4, 0, 0, None, None),
    ]
    df = make_df(spark, rows, "text string, real double, whole long, count int")
    assert_same_rows(to_sorted_tuples(profile_columns("t", df)), expected)


def test_unmatched_plays_get_first_applicable_reason(expect):
    overrides_by_reason = {
        "missing_field": {"length": None},
        "outer_spaces": {"artist": " X "},
        "duration_differs": {"length": 101.0},
        "artist_differs": {"artist": "y"},
    }
    events = [
        make_play_event(user, "x1", **overrides)
        for user, overrides in enumerate(overrides_by_reason.values())
    ]
    events += [
        make_play_event(7, "x9"),
        make_play_event(8, "q"),
        make_play_event(9, "x1"),
    ]
    reasons = [*overrides_by_reason, "title_differs", "not_in_catalog"]
    expect(
        "unmatched_play_reasons", events, [(2026, 9, reason, 1) for reason in reasons]
    )
    expect("match_coverage", events, [(7, 1, 1 / 7)])


def test_missing_tracks_ignore_case_spaces_and_duration_while_heavy_tracks_ignore_only_case(
    expect,
):
    events = [
        make_play_event(1, "q1"),
        make_play_event(1, "Q1 ", "09-15"),
        make_play_event("guest", "Q1", None),
        make_play_event(2, "x1", length=7.0),
    ]
    expect("missing_catalog_tracks", events, [("q", "q1", 3, 1, at("09-15"))])
    expect(
        "approx_heavy_tracks", events, [("q", "q1", 2), ("q", "q1 ", 1), ("x", "x1", 1)]
    )


def test_fuzzy_match_allows_two_edits_two_seconds_and_any_artist_alias(expect):
    records = [
        make_song_record(),
        make_song_record(
            song_id="S2", title="Harbor Light", duration=216.0, artist_name="Tides & Co"
        ),
    ]
    tracks = [
        ("Harbor Lights", 215.4),
        ("Harbor Lights", 215.6),
        ("Harbour Lig", 215.0),
        ("harbour lightsxy", 213.0),
    ]
    tracks.append(("Harbour Lights", 212.9))
    events = [
        make_play_event(user, song, artist="tides & co", length=length)
        for user, (song, length) in enumerate(tracks)
    ]
    matches = [(*tracks[0], "S1", 1), (*tracks[1], "S2", 1), (*tracks[3], "S1", 2)]
    expected = [
        (song, "tides & co", length, song_id, edits, 1)
        for song, length, song_id, edits in matches
    ]
    expect("tolerant_catalog_match", events, expected, song_records=records)


def test_artists_are_grouped_transitively_by_shared_non_blank_names(expect):
    artist_names = [
        ("C", "Ebb"),
        ("B", " ebb"),
        ("B", "Flow"),
        ("A", "FLOW"),
        ("D", ""),
        ("E", " "),
        (None, "Ebb"),
    ]
    records = [
        make_song_record(artist_id=artist_id, artist_name=name)
        for artist_id, name in artist_names
    ]
    expected = [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    expect("artist_identity_groups", [], expected, song_records=records)
