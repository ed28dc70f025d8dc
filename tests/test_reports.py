"""Test each report on a few synthetic plays against manually calculated results."""

from datetime import date

from tests.worked import CATALOG, at, make_play_event, make_play_id

MONDAY = date(2026, 9, 14)


def test_top_titles_aggregate_plays_by_title_within_month(expect):
    cover_song = {**CATALOG[2], "song_id": "y9", "title": "x1"}
    events = [
        make_play_event(1, "x1"),
        make_play_event(1, "x1"),
        make_play_event(2, "x1", artist="y"),
        make_play_event(3, "x2"),
        make_play_event(4, "q"),
        make_play_event(5, "y1", "10-01"),
    ]
    expect(
        "top_titles_in_month",
        events,
        [("x1", 2), ("x2", 1)],
        song_records=[*CATALOG, cover_song],
    )


def test_locations_ignore_case_and_surrounding_spaces(expect):
    song_locations = [
        ("x2", "Bay"),
        ("x2", " bay "),
        ("y1", "BAY"),
        ("x1", "bay"),
        ("x1", " "),
        ("x1", None),
        ("q", "Cove"),
    ]
    events = [
        make_play_event(user, song, location=location)
        for user, (song, location) in enumerate(song_locations)
    ]
    expect(
        "location_top_titles",
        events,
        [("bay", 1, "x2", 2), ("bay", 2, "x1", 1), ("bay", 3, "y1", 1)],
    )


def test_top_artist_share_is_fraction_of_monthly_matched_plays(expect):
    events = [
        make_play_event(1, "y1"),
        make_play_event("guest", "y1"),
        make_play_event(2, "x1"),
        make_play_event(3, "z1"),
        make_play_event(4, "q"),
        make_play_event(1, "x1", None),
    ]
    rows = [
        (1, "Y", "y", 2, 1, 0.5),
        (2, "X", "x", 1, 1, 0.25),
        (3, "Z", "z", 1, 1, 0.25),
    ]
    expect("monthly_top_artists", events, [(2026, 9, *row) for row in rows])


def test_weekly_chart_ranks_by_listeners_and_tracks_chart_history(expect):
    first_week_events = [
        make_play_event(1, "x2"),
        make_play_event(2, "x2", "09-20"),
        *(make_play_event(3, "x1", f"09-1{day}") for day in (4, 5, 6)),
    ]
    expected = [
        (MONDAY, 1, "x2", 2, 2, None, 1),
        (MONDAY, 2, "x1", 1, 3, None, 1),
        (date(2026, 9, 21), 1, "x1", 1, 1, 2, 2),
        (date(2026, 9, 28), 1, "x2", 1, 1, None, 2),
    ]
    expect(
        "weekly_song_chart",
        [
            *first_week_events,
            make_play_event(1, "x1", "09-21"),
            make_play_event(1, "x2", "09-28"),
        ],
        expected,
    )


def test_plays_by_level_is_case_sensitive_and_excludes_null_levels(expect):
    events = [
        make_play_event(user, "q", level=level)
        for user, level in enumerate(["paid", "paid", "Paid", None])
    ]
    expect(
        "plays_by_level",
        [*events, make_play_event("guest", "x1", None)],
        [("paid", 2), ("Paid", 1), ("free", 1)],
    )


def test_every_hour_of_the_week_has_a_row(expect):
    events = [
        make_play_event(1, "q", "09-20T23:00"),
        make_play_event(1, "q", "09-27T23:59", level="paid"),
    ]
    events.append(make_play_event("guest", "q", "09-20T23:30", level=None))
    zero_count_rows = [
        (weekday, hour, 0, 0, 0, 0) for weekday in range(7) for hour in range(24)
    ][:-1]
    expect("plays_by_weekday_hour", events, [*zero_count_rows, (6, 23, 3, 1, 1, 1)])


def test_rollup_counts_distinct_listeners_at_each_grain(expect):
    expected = [
        ("level", 2026, 9, "free", 1, 1, 1),
        ("level", 2026, 10, None, 1, 0, 1),
        ("month", 2026, 9, None, 1, 1, 1),
        ("month", 2026, 10, None, 1, 0, 1),
        ("year", 2026, None, None, 2, 1, 1),
        ("all", None, None, None, 2, 1, 1),
    ]
    expect(
        "plays_rollup",
        [make_play_event(1, "x1"), make_play_event(1, "q", "10-01", level=None)],
        expected,
    )


def test_plays_by_release_decade_includes_unplayed_songs(expect):
    events = [
        make_play_event(1, "x1"),
        make_play_event(2, "x1"),
        make_play_event(3, "z1"),
        make_play_event(4, "q"),
    ]
    expect(
        "plays_by_release_decade",
        events,
        [(1990, 2, 1, 2, 200.0), (2000, 1, 0, 0, 0.0), (None, 1, 1, 1, 100.0)],
    )


def test_plays_wide_distinguishes_level_at_play_time_from_current_level(expect):
    first_ts = at("09-14T08:00")
    second_ts = at("09-15")
    events = [
        make_play_event(1, "x1", "09-14T08:00"),
        make_play_event(1, "q", "09-15", level="paid"),
        make_play_event("guest", "z1", None),
    ]
    expected = [
        (
            make_play_id(1, 1, first_ts),
            first_ts,
            1,
            "free",
            "Eastfield",
            8,
            38,
            0,
            "X",
            "paid",
            "x1",
            1990,
            "x",
            "Northport",
        ),
        (
            make_play_id(1, 1, second_ts),
            second_ts,
            1,
            "paid",
            "Eastfield",
            0,
            38,
            1,
            "X",
            "paid",
            *[None] * 4,
        ),
        (
            make_play_id(1),
            None,
            None,
            "free",
            "Eastfield",
            *[None] * 5,
            "z1",
            None,
            "z",
            "Northport",
        ),
    ]
    expect("plays_wide", events, expected)


def test_listener_share_weights_users_equally_regardless_of_play_count(expect):
    heavy_user_events = [
        make_play_event(1, song, f"09-0{day}", level="paid")
        for day, song in enumerate(["x1", "x2", "x1", "y1"], 1)
    ]
    events = [
        *heavy_user_events,
        make_play_event(2, "y1", level="paid"),
        make_play_event(3, "x1"),
    ]
    expect(
        "artist_payout_shares",
        events,
        [(2026, 9, "X", 3, 0.6, 0.375), (2026, 9, "Y", 2, 0.4, 0.625)],
    )


def test_all_time_listener_count_deduplicates_across_months(expect):
    events = [
        make_play_event(1, "x1"),
        make_play_event(2, "x2"),
        make_play_event(1, "x1", "10-01"),
        make_play_event("guest", "x1"),
    ]
    expect(
        "approx_artist_listeners",
        events,
        [("X", "2026-09", 2, 2), ("X", "2026-10", 1, 1), ("X", "all", 3, 2)],
    )


def test_active_users_use_rolling_7_and_30_day_windows(expect):
    events = [
        make_play_event(user, "q", day)
        for user, day in enumerate(["09-01", "09-07", "09-08", "10-01"])
    ]
    days = [date(2026, 9, 1), date(2026, 9, 7), date(2026, 9, 8), date(2026, 10, 1)]
    daily_metrics = [(1, 1, 1, 1.0), (1, 2, 2, 0.5), (1, 2, 3, 1 / 3), (1, 1, 3, 1 / 3)]
    expect(
        "active_users",
        events,
        [(day, *metrics) for day, metrics in zip(days, daily_metrics)],
    )


def test_cohort_retention_counts_users_returning_after_inactive_week(expect):
    events = [
        make_play_event(1, "q"),
        make_play_event(2, "q", "09-20"),
        make_play_event(1, "q", "09-28"),
        make_play_event(3, "q", "09-29"),
    ]
    expect(
        "cohort_retention",
        events,
        [
            (MONDAY, 0, 2, 2, 1.0),
            (MONDAY, 2, 1, 2, 0.5),
            (date(2026, 9, 28), 0, 1, 1, 1.0),
        ],
    )


def test_listening_profile_finds_longest_streak_and_breaks_artist_ties_by_id(expect):
    events = [
        make_play_event(1, "y1", "09-28"),
        make_play_event(1, "x1", "09-30", level="paid"),
        make_play_event(1, "q", "10-01", sessionid=None),
    ]
    expect("user_listening_profile", events, [(1, 3, 1, 3, 2, at("10-01"), 1 / 3, "X")])


def test_user_level_history_and_monthly_level_changes(expect):
    level_by_day = {
        "09-01": "free",
        "09-02": "Paid",
        "09-03": "free",
        "09-04": "paid",
        "11-01": "free",
    }
    events = [
        *(
            make_play_event(1, "q", day, level=level)
            for day, level in level_by_day.items()
        ),
        make_play_event(2, "q", level="paid"),
    ]
    expected_periods = [
        (1, 1, "free", at("09-01"), at("09-04"), 2),
        (1, 2, "paid", at("09-04"), at("11-01"), 1),
        (1, 3, "free", at("11-01"), None, 1),
        (2, 1, "paid", at("09-14"), None, 1),
    ]
    expect("user_level_history", events, expected_periods)
    expect(
        "monthly_level_changes",
        events,
        [(2026, 9, 1, 1, 1, 0, 2), (2026, 11, 0, 0, 0, 1, 1)],
    )


def test_funnel_steps_require_strictly_increasing_timestamps(expect):
    pages = ["NextSong", "Upgrade", "ConfirmUpgrade"]
    sequential_events = [
        make_play_event(1, "q", f"09-0{day}", page=page)
        for day, page in enumerate(pages, 1)
    ]
    simultaneous_events = [
        make_play_event(2, "q", page=page, iteminsession=item)
        for item, page in enumerate(pages)
    ]
    events = [
        *sequential_events,
        make_play_event(1, "q", "09-03T00:30", level="paid"),
        *simultaneous_events,
    ]
    expect("upgrade_funnel", events, [(2026, 9, 2, 1, 1, 1, 48.5)])


def test_client_is_parsed_from_user_agent_prefix(expect):
    user_agent = "Tune/1.2 (Fon; OS 9)"
    events = [
        make_play_event(1, "q", useragent=user_agent, status=400),
        make_play_event(1, "q", useragent="Resent/1 (a; b)", status=500),
        make_play_event(
            "01", "q", useragent=f'"{user_agent} more"', page="Home", status=399
        ),
        make_play_event("", "q", useragent=user_agent, status=None),
        make_play_event(2, "q", useragent="Tune/1.2 (Fon;OS)", status=None),
        make_play_event(3, "q", useragent=None, status=None),
        make_play_event(4, "q", useragent=user_agent, corrupt_record="{"),
    ]
    expect(
        "client_usage_errors",
        events,
        [("Tune", "1.2", "Fon", "OS 9", 3, 1, 1, 0.5), (*[None] * 4, 2, 2, 0, None)],
    )
