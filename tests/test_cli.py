"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from playlake import cli
from playlake.model.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    SONGPLAYS_WITH_LINEAGE,
    USERS,
)
from playlake.model.star import Star
from playlake.plans.lake import Lake
from playlake.plans.repair import RECOVERED_PLAYS
from playlake.registry import LAKE_REPORTS, QUERIES
from playlake.sources.files import make_unique_name
from tests.comparing import STATEMENTS, assert_same_table, run_sql, to_sorted_tuples
from tests.rows import list_parquet_files, make_event_json, to_epoch_ms, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(
        cli, "create_session", lambda master, settings: spark.newSession()
    )
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def stored_star(spark, awkward_archive):
    star = Star.from_archive(spark, awkward_archive)
    lake = Lake.in_scratch(spark)
    for spec, df in (
        (SONGS, star.songs),
        (ARTISTS, star.artists),
        (SONGPLAYS, star.songplays),
    ):
        lake.table(spec).overwrite(df)
    return lake


def test_lake_lifecycle_end_to_end(spark, run, raw, lake, tmp_path, capsys):
    zone_args = ("--raw", raw, "--lake", lake.root)
    database = make_unique_name("music")
    assert run("build", *zone_args, "--traced") == 0
    assert run("register", database, "--lake", lake.root) == 0

    write_lines(
        raw / "log_data/2026-11-05.json",
        make_event_json(ts=to_epoch_ms("2026-11-05")),
        make_event_json(ts="77"),
    )
    assert run("load-day", "2026-11-05", *zone_args) == 0
    assert run("load-day", "2026-11-06", *zone_args) == 0
    write_lines(
        raw / "log_data/2026-11-06.json", make_event_json(ts=to_epoch_ms("2026-11-06"))
    )
    assert run("stream", "songplays", *zone_args) == 0
    assert run("compact", "--lake", lake.root) == 0
    fact_table = lake.table(SONGPLAYS_WITH_LINEAGE)
    assert (
        len(list_parquet_files(fact_table.path)),
        fact_table.read().filter("ts IS NOT NULL").count(),
    ) == (3, 5)

    assert run("register", database, "--lake", lake.root) == 0
    assert spark.table(f"{database}.songplays").count() == 5
    assert run("replay-quarantine", *zone_args) == 0
    assert to_sorted_tuples(lake.table(RECOVERED_PLAYS).read().select("ts")) == [(77,)]

    write_lines(tmp_path / "accounts.txt", "13", "")
    assert (
        run("erase", "--lake", lake.root, "--accounts", tmp_path / "accounts.txt") == 0
    )
    for spec in (SONGPLAYS, USERS):
        assert to_sorted_tuples(
            lake.table(spec).read().select("user_id").distinct()
        ) == [(12,)]

    titles_sql = "SELECT title, count(*) AS n FROM songplays JOIN songs USING (song_id) WHERE month = 11 GROUP BY title"
    assert run("sql", titles_sql, "--lake", lake.root) == 0
    assert "|Harbour Lights|  2|" in capsys.readouterr().out


def test_load_day_makes_new_partition_queryable_by_table_name(run, raw, lake, capsys):
    zone_args = ("--raw", raw, "--lake", lake.root)
    database_args = ("--database", make_unique_name("music"))
    assert run("build", *zone_args, "--traced", *database_args) == 0
    write_lines(
        raw / "log_data/2026-11-05.json",
        make_event_json(ts=to_epoch_ms("2026-11-05"), song="Undertow"),
    )
    assert run("load-day", "2026-11-05", *zone_args, *database_args) == 0
    for source_args in (database_args, ("--lake", lake.root)):
        assert run("top-titles", 2026, 11, *source_args) == 0
        assert "|Undertow|    1|" in capsys.readouterr().out


def test_compare_and_profile_run_on_stored_lakes(run, raw, lake, stored_star, capsys):
    assert run("build", "--raw", raw, "--lake", lake.root) == 0
    assert run("compare", "--lake", lake.root, "--other", lake.root) == 0
    assert "songs|" not in capsys.readouterr().out
    assert run("compare", "--lake", lake.root, "--other", stored_star.root) == 0
    assert "songs|" in capsys.readouterr().out
    assert run("profile", "users", "--lake", lake.root) == 0
    assert "first_name|" in capsys.readouterr().out


def test_failed_quality_check_is_logged_and_returns_exit_code_one(
    run, raw, lake, caplog
):
    write_lines(raw / "log_data/unvetted.json", make_event_json(userid="guest"))
    assert run("build", "--raw", raw, "--lake", lake.root) == 1
    assert "users failed its key check: 1 null keys" in caplog.text


def test_invalid_root_fails_instead_of_reading_as_empty(run, tmp_path, caplog):
    assert run("report", "plays_by_level", "--lake", tmp_path) == 1
    assert "build the lake first" in caplog.text
    assert run("build", "--raw", tmp_path, "--lake", tmp_path / "lake") == 1
    assert "song_data" in caplog.text


def test_named_query_runs_on_archive(run, awkward_archive, capsys):
    assert run("query", "plays_by_level", "--archive", awkward_archive) == 0
    assert "paid" in capsys.readouterr().out


@pytest.mark.parametrize("name", LAKE_REPORTS)
def test_report_on_stored_tables_matches_report_on_raw_log(
    spark, run, stored_star, awkward_archive, tmp_path, name
):
    assert (
        run(
            "report", name, "--lake", stored_star.root, "--save-to", tmp_path / "result"
        )
        == 0
    )
    if name in STATEMENTS:
        expected = run_sql(awkward_archive, STATEMENTS[name])
    else:
        expected = QUERIES[name](spark, awkward_archive).toArrow()
    assert_same_table(spark.read.parquet(str(tmp_path / "result")), expected)
