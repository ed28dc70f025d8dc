"""Test reading JSON Lines files from the raw zone. The malformed lines are synthetic."""

import json
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playlake.sources import raw_zone
from playlake.sources.archive import restore_raw_zone
from playlake.sources.files import join_path, with_s3a_scheme
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.raw_zone import LOG_DATA, SONG_DATA, RawZone
from playlake.sources.schemas import (
    EVENT_SCHEMA,
    EVENT_JSON_SCHEMA,
    SONG_RECORD_SCHEMA,
    TEXT,
    columns,
)
from tests.archives import TRUNCATED_LINE
from tests.comparing import sort_rows, to_sorted_tuples
from tests.rows import make_event_json, make_song_record, write_lines

MALFORMED_LINES = [
    TRUNCATED_LINE,
    "404",
    "null",
    '"text"',
    " WARN  verloren: Ж🎵\t",
    "one\rline",
    make_event_json(status="200"),
    make_event_json(registration="soon"),
    make_event_json(ts=1.5),
    make_event_json(sessionid=2**63),
    f"[{make_event_json()}, 7]",
]


@pytest.fixture
def zone(spark, tmp_path):
    """Return a factory that creates a raw zone with the given lines in both the song and log feeds."""

    def make_raw_zone(*lines: str) -> RawZone:
        for feed in (SONG_DATA, LOG_DATA):
            write_lines(tmp_path / feed / "lines.json", *lines)
        return RawZone(spark, str(tmp_path))

    return make_raw_zone


def test_malformed_line_yields_one_row_with_only_corrupt_record(zone):
    null_fields = (None,) * len(EVENT_SCHEMA)
    assert to_sorted_tuples(zone(*MALFORMED_LINES).events()) == sort_rows(
        (*null_fields, line) for line in MALFORMED_LINES
    )


def test_blank_lines_and_irregular_valid_json_are_not_marked_corrupt(zone):
    lines = [
        "",
        " \t",
        "[]",
        "{}",
        '{"userId": 5, "extra": {"a": 1}}',
        '{"userid": "6"}',
        '[{"userId": "7"}, {}]\r',
    ]
    parsed_df = zone(*lines, "\x0b\x0c").events().select("userid", "corrupt_record")
    assert to_sorted_tuples(parsed_df) == [
        ("5", None),
        ("7", None),
        *[(None, None)] * 3,
    ]


def test_column_pruning_does_not_skip_field_validation(spark, tmp_path):
    write_lines(
        tmp_path / "log_data/events.json",
        make_event_json(),
        make_event_json(status="OK"),
    )
    events = RawZone(spark, str(tmp_path)).events()
    assert events.filter(F.col("page") == "NextSong").select("userid").count() == 1


def test_invalid_song_value_nulls_its_field_and_unparseable_line_nulls_all_fields(zone):
    songs = zone(
        json.dumps(make_song_record(num_songs="1", year=2**31)),
        json.dumps(make_song_record(year="1"))[:-1],
        "",
    ).songs()
    assert to_sorted_tuples(songs) == [
        tuple(make_song_record(num_songs=None, year=None).values()),
        (None,) * len(SONG_RECORD_SCHEMA),
    ]


@pytest.mark.parametrize(
    "value", ["1.50", "1e2", "12345678901234567890.123", '{"é": 1.10}', "[1.0, true]"]
)
def test_string_field_preserves_non_string_json_value_verbatim(zone, value):
    json_line = f'{{"artist": "Ж🎵", "song": {value}, "title": {value}}}'
    raw = zone(json_line, f"[{json_line}, {json_line}]")
    assert (
        to_sorted_tuples(raw.events().select("song"))
        == to_sorted_tuples(raw.songs().select("title"))
        == [(value,)] * 3
    )


def test_parsed_events_match_spark_json_reader(spark, sample_archive):
    raw = restore_raw_zone(spark, sample_archive, "log_lines", "log_backfill")
    schema = columns(EVENT_JSON_SCHEMA, _corrupt_record=TEXT)
    native_df = spark.read.json(
        join_path(raw.root, LOG_DATA), schema, recursiveFileLookup=True
    )
    expected = [
        row if row[-1] is None else (None,) * len(EVENT_SCHEMA) + row[-1:]
        for row in to_sorted_tuples(native_df)
    ]
    assert to_sorted_tuples(raw.events()) == sort_rows(expected)


def test_quarantine_returns_lines_verbatim_and_retains_only_latest_run(
    spark, lake, tmp_path
):
    write_lines(
        tmp_path / "log_data/a/b/c/d/events.json",
        *MALFORMED_LINES,
        make_event_json(),
        MALFORMED_LINES[0],
    )
    malformed_df = extract_malformed_lines(
        RawZone(spark, tmp_path.as_uri() + "/").events()
    )
    for _ in range(2):
        lake.quarantine.replace(malformed_df)
    assert to_sorted_tuples(lake.quarantine.read()) == sort_rows(
        (line,) for line in [*MALFORMED_LINES, MALFORMED_LINES[0]]
    )
    lake.quarantine.replace(malformed_df.limit(0))
    assert lake.quarantine.read().count() == 0


def test_daily_read_scans_only_files_for_that_day(spark, raw):
    day = date(2026, 10, 2)
    events = RawZone(spark, str(raw)).events_of(day)
    assert to_sorted_tuples(events.select("userid", "file_date")) == [
        ("12", day),
        ("13", day),
    ]
    assert len(events.inputFiles()) == 1


def test_daily_read_prunes_directories_for_other_dates(spark, raw, monkeypatch):
    for path in (
        "2025/10/x.json",
        "in/day=2026-10-02/a.json",
        "in/day=2026-10-03/b.json",
        "in/of-2026-10-02.json",
    ):
        write_lines(raw / LOG_DATA / path, make_event_json())
    mock_entries = Mock(side_effect=raw_zone.entries)
    monkeypatch.setattr(raw_zone, "entries", mock_entries)
    assert RawZone(spark, str(raw)).events_of(date(2026, 10, 2)).count() == 3
    listed_dirs = [
        call.args[1].partition(LOG_DATA)[2] for call in mock_entries.call_args_list
    ]
    assert listed_dirs == ["", "/2026", "/2026/10", "/in", "/in/day=2026-10-02"]


@pytest.mark.parametrize(
    ("uri", "expected"),
    [
        ("s3://bucket/raw", "s3a://bucket/raw"),
        ("hdfs://cluster/s3", "hdfs://cluster/s3"),
        ("s3", "s3"),
    ],
)
def test_only_s3_scheme_is_rewritten_to_s3a(uri, expected):
    assert with_s3a_scheme(uri) == expected
