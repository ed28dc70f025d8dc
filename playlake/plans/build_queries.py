"""Full lake builds in the scratch directory, using the raw files archived in `data_dir`."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.model.plays import is_play
from playlake.model.specs import SONGPLAYS, STAR_TABLES, TIME, USERS
from playlake.model.star import Star
from playlake.operators.joins import lookup, broadcast_or_salted_lookup
from playlake.parallel import run_concurrently
from playlake.plans.build import build_lake
from playlake.plans.daily import load_raw_day
from playlake.plans.lake import Lake, count_partition_rows, compare_partition_counts
from playlake.plans.repair import RECOVERED_PLAYS, replay_quarantine
from playlake.quality.comparison import compare_lakes
from playlake.quality.gate import FAIL, SKIPPED, KeyCheck, QualityGateError
from playlake.reports.charts import MONTHLY_TITLES_SCHEMA, top_titles_by_month
from playlake.sources.archive import read_archive, restore_lines, restore_raw_zone
from playlake.sources.files import make_unique_name
from playlake.sources.literals import create_literal_df
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.raw_zone import LOG_DATA, RawZone, parse_filename_date
from playlake.sources.schemas import INT, LONG, TEXT, columns
from playlake.sources.scratch import checkpoint, staging
from playlake.sources.sql_catalog import Database

_NEW_DAYS = tuple(date(2027, 1, day) for day in range(1, 6))
_RELOADED_DAY = date(2026, 12, 29)


class _SimulatedFailure(Exception):
    """Raised to abort a build between two table writes and exercise restart recovery."""


def lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake and report each table's check status with its row and partition counts."""
    raw = restore_raw_zone(spark, data_dir, "song_lines", "log_lines")
    lake = Lake.in_scratch(spark)
    check_report = _build_check_report(spark, _try_build(raw, lake))
    matched_count = lake.table(SONGPLAYS).read().agg(F.count("song_id")).scalar()
    return lookup(lake.totals(), check_report, ["table_name"]).select(
        "table_name",
        "status",
        "stored_rows",
        "stored_partitions",
        F.when(F.col("table_name") == SONGPLAYS.name, matched_count).alias(
            "matched_rows"
        ),
    )


def lake_rebuild_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, add the unvalidated backfill to the raw zone, and rebuild the same lake.

    If the backfill fails a check, the tables keep their rows and only the quarantine changes.
    """
    raw = restore_raw_zone(spark, data_dir, "song_lines", "log_lines")
    lake = Lake.in_scratch(spark)
    _try_build(raw, lake)
    counts_before = checkpoint(
        lake.totals().select("table_name", F.col("stored_rows").alias("rows_before"))
    )
    restore_lines(raw, data_dir, "song_backfill", "log_backfill")
    check_report = _build_check_report(spark, _try_build(raw, lake))
    return lookup(
        lookup(lake.totals(), counts_before, ["table_name"]),
        check_report,
        ["table_name"],
    ).select(
        *check_report.columns, "rows_before", F.col("stored_rows").alias("rows_after")
    )


def lake_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = USERS.name
) -> DataFrame:
    """Simulate a failure after the `stop_after` table is published, rerun the build, and return the fact table."""
    raw = restore_raw_zone(spark, data_dir, "song_lines", "log_lines")
    lake = Lake.in_scratch(spark)

    def inject_failure(table_name: str) -> None:
        if table_name == stop_after:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure, QualityGateError):
        build_lake(spark, raw.root, lake.root, on_published=inject_failure)
    _try_build(raw, lake)
    return lake.table(SONGPLAYS).read()


def lake_reload_late_data(
    spark: SparkSession, data_dir: str, first_late_file: str = "log_data/2026/12"
) -> DataFrame:
    """Build before and after the late log files (`first_late_file` onward) arrive, and compare partition counts."""
    raw = restore_raw_zone(spark, data_dir, "song_lines")
    lake = Lake.in_scratch(spark)
    lines = read_archive(spark, data_dir, "log_lines")
    is_early = F.col("file_path") < first_late_file

    def land_and_build(batch_name: str, batch_lines: DataFrame) -> DataFrame:
        raw.land(batch_lines, LOG_DATA, batch_name)
        _try_build(raw, lake)
        return lake.inventory()

    counts_before = checkpoint(land_and_build("early", lines.filter(is_early)))
    return compare_partition_counts(
        counts_before, land_and_build("late", lines.filter(~is_early))
    )


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the lake, then count rows and columns using only the catalog table names."""
    raw = restore_raw_zone(spark, data_dir, "song_lines", "log_lines")
    lake = Lake.in_scratch(spark)
    if _try_build(raw, lake)[-1].status == FAIL:
        return lake.inventory().withColumn("column_count", F.lit(0))
    database = lake.register(make_unique_name("lake"))
    tables = [
        (spec, spark.table(database.qualified(spec.name))) for spec in STAR_TABLES
    ]
    column_counts = [(spec.name, len(rows.columns)) for spec, rows in tables]
    column_counts_df = create_literal_df(
        spark, column_counts, columns(table_name=TEXT, column_count=INT)
    )
    return lookup(count_partition_rows(tables), column_counts_df, ["table_name"])


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed log lines, repair them where possible, and return the recovered plays."""
    raw = restore_raw_zone(spark, data_dir, "log_lines")
    lake = Lake.in_scratch(spark)
    key = ("userid", "sessionid", "iteminsession", "ts")
    with staging(spark) as stage:
        events = stage(raw.events().select(*key, "page", "corrupt_record"))
        lake.quarantine.replace(extract_malformed_lines(events))
        replay_quarantine(lake, events)
    return (
        lake.table(RECOVERED_PLAYS)
        .read()
        .select(*key, "song", "artist", "length", "level", "status")
    )


def lake_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build without the first five days of 2027, load them incrementally, reload an old day, and return the plays.

    Each play is enriched with its user and time dimension attributes, plus the row counts of those tables
    and the quarantine. A failed check skips the remaining loads.
    """
    raw = restore_raw_zone(spark, data_dir, "song_lines")
    lake = Lake.in_scratch(spark)
    lines = read_archive(spark, data_dir, "log_lines")
    is_new = parse_filename_date(F.col("file_path")).isin(*_NEW_DAYS).eqNullSafe(True)
    raw.land_by_day(lines.filter(~is_new), "built")
    with suppress(QualityGateError):
        build_lake(spark, raw.root, lake.root, traced=True)
        raw.land_by_day(lines.filter(is_new), "daily")
        tracks = lake.tracks()
        for day in (*_NEW_DAYS, _RELOADED_DAY):
            load_raw_day(spark, raw.root, lake.root, day, tracks=tracks)

    plays, users, time = (lake.table(spec).read() for spec in (SONGPLAYS, USERS, TIME))
    tables_to_count = {
        "user_rows": users,
        "time_rows": time,
        "quarantined_lines": lake.quarantine.read(),
    }
    enriched = broadcast_or_salted_lookup(
        plays,
        users.withColumnRenamed("level", "current_level"),
        USERS.key,
        by=SONGPLAYS.key,
    )
    enriched = broadcast_or_salted_lookup(
        enriched, time.select(*TIME.key, "week", "weekday"), TIME.key, by=SONGPLAYS.key
    )
    return enriched.withColumns(
        {name: F.lit(rows.count()).cast(LONG) for name, rows in tables_to_count.items()}
    )


def lake_load_to_report(
    spark: SparkSession, data_dir: str, first_late_file: str = "log_data/2026/10"
) -> DataFrame:
    """Report monthly top titles before and after loading the late log files (`first_late_file` onward).

    Each load refreshes the catalog itself, and the report reads tables by name only.
    """
    raw = restore_raw_zone(spark, data_dir, "song_lines")
    lake = Lake.in_scratch(spark)
    database = Database(spark, make_unique_name("lake"))
    lines = read_archive(spark, data_dir, "log_lines")
    is_early = F.col("file_path") < first_late_file

    def load_and_report(load_number: int, batch_lines: DataFrame) -> DataFrame:
        raw.land(batch_lines, LOG_DATA, f"load-{load_number}")
        _try_build(raw, lake, database.name)
        is_loaded = database.has(lake.table(SONGPLAYS))
        top_titles = (
            top_titles_by_month(database)
            if is_loaded
            else create_literal_df(spark, [], MONTHLY_TITLES_SCHEMA)
        )
        return checkpoint(top_titles.select(F.lit(load_number).alias("load_no"), "*"))

    return load_and_report(1, lines.filter(is_early)).unionByName(
        load_and_report(2, lines.filter(~is_early))
    )


def lake_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables without and with the backfill, skipping validation, and return the keys that differ."""

    def write_lake(*archive_names: str) -> str:
        raw = restore_raw_zone(spark, data_dir, *archive_names)
        lake = Lake.in_scratch(spark)
        with staging(spark) as stage:
            star = Star(stage(raw.songs()), stage(raw.events().filter(is_play())))
            run_concurrently(
                spark,
                *(
                    partial(lake.table(spec).overwrite, rows)
                    for spec, rows in star.tables()
                ),
            )
        return lake.root

    baseline = ("song_lines", "log_lines")
    backfill = ("song_backfill", "log_backfill")
    return compare_lakes(
        spark,
        *run_concurrently(
            spark,
            partial(write_lake, *baseline),
            partial(write_lake, *baseline, *backfill),
        ),
    )


def _try_build(raw: RawZone, lake: Lake, database: str | None = None) -> list[KeyCheck]:
    """Run a build and return its checks, up to and including the first failure."""
    try:
        return build_lake(lake.spark, raw.root, lake.root, database=database).checks
    except QualityGateError as error:
        return error.checks


def _build_check_report(spark: SparkSession, checks: list[KeyCheck]) -> DataFrame:
    checked = [
        (check.table_name, check.status, check.duplicate_keys, check.null_keys)
        for check in checks
    ]
    skipped = [(spec.name, SKIPPED, None, None) for spec in STAR_TABLES[len(checks) :]]
    schema = columns(table_name=TEXT, status=TEXT, duplicate_keys=LONG, null_keys=LONG)
    return create_literal_df(spark, checked + skipped, schema)
