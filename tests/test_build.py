"""End-to-end tests for the full build and the daily load, from raw files to stored tables."""

import json
from datetime import date
from pathlib import Path

import pytest

from playlake.model.specs import SONGPLAYS, STAR_TABLES, STAR_TABLES_WITH_LINEAGE
from playlake.plans.build import build_lake
from playlake.plans.daily import load_raw_day
from playlake.plans.lake import Lake
from playlake.plans.repair import RECOVERED_PLAYS, replay_quarantine
from playlake.quality.gate import QualityGateError
from playlake.registry import QUERIES
from playlake.reports.charts import top_titles
from playlake.sources.files import make_unique_name
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.raw_zone import RawZone
from playlake.sources.scratch import get_scratch_root
from playlake.sources.tables import ParquetTable, TableError
from tests.archives import TRUNCATED_LINE, write_archive, write_raw_zone
from tests.comparing import sort_rows, to_sorted_tuples
from tests.executions import executed_plans
from tests.faults import crash_at, make_table_predicate
from tests.rows import (
    list_parquet_files,
    make_event_json,
    to_epoch_ms,
    make_song_record,
    write_lines,
)

NEXT_DAY = date(2026, 11, 5)


def content(lake: Lake, specs=STAR_TABLES) -> dict[str, list]:
    tables = {spec.name: to_sorted_tuples(lake.table(spec).read()) for spec in specs}
    return {**tables, "quarantine": to_sorted_tuples(lake.quarantine.read())}


def write_next_day_events(raw: Path, *lines: str) -> None:
    write_lines(raw / f"log_data/2026/11/{NEXT_DAY}-events.json", *lines)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run an uninterrupted build using URIs with trailing slashes, and return the lake and build report."""
    base_dir = tmp_path_factory.mktemp("built")
    report = build_lake(
        spark,
        write_raw_zone(base_dir / "raw").as_uri() + "/",
        (base_dir / "lake").as_uri() + "/",
    )
    return Lake(spark, str(base_dir / "lake")), report


def test_build_produces_expected_partition_layout_and_report(built):
    lake, report = built
    assert sorted(str(Path(name).parent) for name in list_parquet_files(lake.root)) == [
        "artists",
        "songplays/year=2026/month=10",
        "songplays/year=2026/month=9",
        "songs/year=1998",
        "songs/year=__HIVE_DEFAULT_PARTITION__",
        "time/year=2026/month=10",
        "time/year=2026/month=9",
        "users",
    ]
    assert (report.plays, report.matched_plays) == (3, 2)
    assert to_sorted_tuples(lake.quarantine.read()) == [(TRUNCATED_LINE,)]


def test_top_titles_prunes_partitions_to_requested_month(built):
    chart = top_titles(built[0].register(make_unique_name("lake")), 2026, 9)
    assert to_sorted_tuples(chart) == [("Harbour Lights", 1)]
    assert [
        Path(name).parent.name for name in chart.inputFiles() if SONGPLAYS.name in name
    ] == ["month=9"]


@pytest.mark.parametrize(
    ("feed", "line", "table"),
    [
        ("song_data", "{cut off", "artists"),
        ("log_data", make_event_json(userid="guest-7"), "users"),
        ("log_data", make_event_json(ts=None), "time"),
        ("log_data", make_event_json(iteminsession=1), "songplays"),
    ],
    ids=["unreadable song", "unusable user id", "no time", "shared play id"],
)
def test_failed_quality_check_writes_only_quarantine(
    spark, raw, lake, feed, line, table
):
    write_lines(raw / feed / "unvetted.json", line)
    staged_before = set(Path(get_scratch_root(spark)).glob("stage_*"))
    with pytest.raises(QualityGateError, match=f"^{table} failed"):
        build_lake(spark, str(raw), lake.root)
    assert (list_parquet_files(lake.root), lake.quarantine.read().count()) == (set(), 1)
    assert set(Path(get_scratch_root(spark)).glob("stage_*")) == staged_before


@pytest.mark.parametrize("table", ["songs", "users", "songplays"])
def test_restarted_build_matches_uninterrupted_build(spark, raw, lake, built, table):
    with crash_at(ParquetTable, "overwrite", make_table_predicate(table)):
        build_lake(spark, str(raw), lake.root)
    assert lake.table(SONGPLAYS).read().count() == 0
    build_lake(spark, str(raw), lake.root)
    assert content(lake) == content(built[0])


def test_retried_daily_load_is_idempotent_and_matches_full_build(
    spark, raw, lake, tmp_path
):
    build_lake(spark, str(raw), lake.root, traced=True)
    late_event = make_event_json(ts=to_epoch_ms("2026-09-30"), song="Undertow")
    new_event = make_event_json(ts=to_epoch_ms("2026-11-05"), userid="14")
    write_next_day_events(raw, make_event_json(), late_event, new_event, "404")

    with crash_at(ParquetTable, "append", make_table_predicate("songplays")):
        load_raw_day(spark, str(raw), lake.root, NEXT_DAY)
    load_stats = load_raw_day(spark, str(raw), lake.root, NEXT_DAY)
    assert sorted(load_stats) == [
        (NEXT_DAY, 2026, 9, 1, 1, 2),
        (NEXT_DAY, 2026, 11, 1, 1, 1),
    ]
    assert load_raw_day(spark, str(raw), lake.root, NEXT_DAY) == []

    rebuilt = Lake(spark, str(tmp_path / "rebuilt"))
    build_lake(spark, str(raw), rebuilt.root, traced=True)
    assert content(lake, STAR_TABLES_WITH_LINEAGE) == content(
        rebuilt, STAR_TABLES_WITH_LINEAGE
    )


def test_higher_ranked_redelivery_replaces_stored_play_and_user(
    spark, raw, lake, tmp_path
):
    build_lake(spark, str(raw), lake.root, traced=True)
    september_files = {
        name for name in list_parquet_files(lake.root) if "month=9" in name
    }
    replacement_event = make_event_json(
        ts=to_epoch_ms("2026-10-02"), auth="Guest", firstname="Zed", song="Undertow"
    )
    write_next_day_events(
        raw,
        replacement_event,
        make_event_json(level="paid"),
        make_event_json(
            ts=to_epoch_ms("2026-10-02"), userid="13", auth=None, level="a"
        ),
    )
    with crash_at(ParquetTable, "_publish", make_table_predicate("songplays")):
        load_raw_day(spark, str(raw), lake.root, NEXT_DAY)
    load_raw_day(spark, str(raw), lake.root, NEXT_DAY)

    rebuilt = Lake(spark, str(tmp_path / "rebuilt"))
    build_lake(spark, str(raw), rebuilt.root, traced=True)
    assert content(lake, STAR_TABLES_WITH_LINEAGE) == content(
        rebuilt, STAR_TABLES_WITH_LINEAGE
    )
    assert content(lake)["users"][0][:2] == (
        12,
        "Zed",
    ) and september_files < list_parquet_files(lake.root)


def test_daily_load_with_nulls_and_duplicates_joins_catalog_once_and_matches_full_build(
    spark, raw, lake, tmp_path
):
    null_cases = [
        {"ts": 1, "sessionid": None},
        {"ts": 2, "iteminsession": None},
        {"ts": 3, "song": None, "length": None},
    ]
    write_lines(
        raw / "log_data/2026/10/2026-10-03-events.json",
        *(make_event_json(level=None, **overrides) for overrides in null_cases),
    )
    build_lake(spark, str(raw), lake.root, traced=True)
    replacement_event = make_event_json(**null_cases[0])
    duplicate_event = make_event_json(level=None, **null_cases[2])
    new_event = make_event_json(ts=4, artist=None)
    write_next_day_events(
        raw, *[replacement_event, duplicate_event, new_event, make_event_json(ts=4)] * 2
    )
    with executed_plans(spark) as plans:
        load_stats = load_raw_day(spark, str(raw), lake.root, NEXT_DAY)

    rebuilt = Lake(spark, str(tmp_path / "rebuilt"))
    build_lake(spark, str(raw), rebuilt.root, traced=True)
    assert load_stats == [(NEXT_DAY, 1970, 1, 1, 1, 4)]
    assert content(lake, STAR_TABLES_WITH_LINEAGE) == content(
        rebuilt, STAR_TABLES_WITH_LINEAGE
    )
    assert sum("_lookup_title_key" in plan for plan in plans) == 1


def test_multi_day_load_scans_stored_catalog_once(spark, tmp_path):
    song_lines = [("song_data/A/songs.json", 1, json.dumps(make_song_record()))]
    pages = {"2026-09-14": "NextSong", "2027-01-01": "Home", "2027-01-02": "Home"}
    log_lines = [
        (f"log_data/{day}-events.json", 1, make_event_json(page=page))
        for day, page in pages.items()
    ]
    with executed_plans(spark) as plans:
        plays = QUERIES["lake_daily_run"](
            spark, write_archive(tmp_path, song_lines=song_lines, log_lines=log_lines)
        )
    assert to_sorted_tuples(plays.select("song_id")) == [("S1",)]
    assert sum("/songs]" in plan and "Scan parquet" in plan for plan in plans) == 1


def test_id_collision_with_stored_play_fails_before_any_table_changes(spark, raw, lake):
    build_lake(spark, str(raw), lake.root, traced=True)
    files_before = list_parquet_files(lake.root)
    write_next_day_events(
        raw, make_event_json(iteminsession=1), make_event_json(userid="14"), "404"
    )
    with pytest.raises(
        QualityGateError, match="songplays failed its key check: 1 duplicate keys"
    ):
        load_raw_day(spark, str(raw), lake.root, NEXT_DAY)
    assert (list_parquet_files(lake.root), lake.quarantine.read().count()) == (
        files_before,
        2,
    )


def test_daily_load_is_noop_when_day_is_already_loaded_or_has_no_files_or_plays(
    spark, raw, lake
):
    build_lake(spark, str(raw), lake.root, traced=True)
    files_before = list_parquet_files(lake.root)
    write_next_day_events(raw, make_event_json(page="Home"))
    for day in (date(2026, 9, 14), date(2026, 9, 15), NEXT_DAY):
        assert load_raw_day(spark, str(raw), lake.root, day) == []
    assert (
        list_parquet_files(lake.root),
        to_sorted_tuples(lake.quarantine.read()),
    ) == (files_before, [(TRUNCATED_LINE,)])


def test_daily_load_rejects_lake_without_lineage_columns(spark, raw, built):
    lake = built[0]
    files_before = list_parquet_files(built[0].root)
    write_next_day_events(
        raw, make_event_json(), make_event_json(ts=to_epoch_ms("2026-11-05"))
    )
    with pytest.raises(TableError):
        load_raw_day(spark, str(raw), lake.root, NEXT_DAY)
    assert list_parquet_files(lake.root) == files_before


def test_replay_recovers_quoted_numbers_idempotently_and_retains_unrepairable_lines(
    spark, raw, lake
):
    unrepairable_lines = [make_event_json(status="OK"), make_event_json(status="200.5")]
    duplicate_event = make_event_json(status="200")
    write_next_day_events(
        raw,
        *[make_event_json(ts="77").replace('"Eastfield"', "1.50")] * 2,
        duplicate_event,
        *unrepairable_lines,
    )
    events = RawZone(spark, str(raw)).events()
    lake.quarantine.replace(extract_malformed_lines(events))
    for _ in range(2):
        unrepairable = replay_quarantine(lake, events)
    assert to_sorted_tuples(
        lake.table(RECOVERED_PLAYS).read().select("ts", "status", "location")
    ) == [(77, 200, "1.50")]
    assert to_sorted_tuples(unrepairable.read()) == sort_rows(
        (line,) for line in [*unrepairable_lines, TRUNCATED_LINE]
    )
