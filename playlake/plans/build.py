"""Full build of the five curated tables from the raw zone."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.keys import all_not_null
from playlake.model.plays import (
    deduplicate_plays,
    is_play,
    is_well_formed,
    extract_play_events,
    build_time_dimension,
    build_traced_users,
    with_fact_columns,
)
from playlake.model.songs import (
    build_artist_dimension,
    build_song_dimension,
    build_track_lookup,
)
from playlake.model.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    STAR_TABLES_WITH_LINEAGE,
    USERS,
)
from playlake.operators.joins import broadcast_if_small
from playlake.parallel import run_concurrently
from playlake.plans.lake import Lake
from playlake.quality.gate import KeyCheck, enforce_keys
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.raw_zone import RawZone
from playlake.sources.scratch import checkpoint, staging
from playlake.sources.tables import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Passed key checks and counts of total and matched plays. A low match rate does not fail the build."""

    checks: list[KeyCheck]
    plays: int
    matched_plays: int


def build_lake(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    *,
    traced: bool = False,
    database: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> BuildReport:
    """Quarantine malformed log lines, build the star schema, validate its keys and publish it.

    If a check fails, `QualityGateError` is raised and no table is modified; the quarantine is written
    beforehand for debugging. The fact table is published last, so no play appears before its dimensions.

    The build overwrites the partitions it has rows for and fully overwrites unpartitioned tables, so it
    needs the complete raw zone. This makes it idempotent and safe to rerun after a partial failure.

    If `traced` is set, the fact and users tables keep the lineage columns that incremental loads need.
    If `database` is given, a successful build registers or refreshes the tables there.
    `on_published` is called with each table's name after it is written.
    """
    raw = RawZone(spark, raw_root)
    lake = Lake(spark, lake_root)
    *dimensions, fact = STAR_TABLES_WITH_LINEAGE if traced else STAR_TABLES

    def publish(spec: TableSpec, rows: DataFrame, row_count: int) -> None:
        table = lake.table(spec)
        table.overwrite(
            rows, max_files=None if spec.partition_by else table.files_needed(row_count)
        )
        log.info("published %s", spec.name)
        if on_published:
            on_published(spec.name)

    with staging(spark) as stage:
        # Parse the JSON once; downstream steps read only the columns they need from the staged copy.
        (songs, artists, tracks), events = run_concurrently(
            spark,
            lambda: _build_catalog_tables(raw.songs()),
            lambda: stage(raw.located_events().filter(is_play() | ~is_well_formed())),
        )
        _, users, time, songplays = run_concurrently(
            spark,
            lambda: lake.quarantine.replace_by_day(
                extract_malformed_lines(events, "file_date")
            ),
            lambda: checkpoint(build_traced_users(events)),
            lambda: checkpoint(build_time_dimension(extract_play_events(events))),
            lambda: stage(
                with_fact_columns(
                    deduplicate_plays(events, to_match=tracks), tracks
                ).select(fact.schema.names)
            ),
        )
        tables = {
            SONGS.name: songs,
            ARTISTS.name: artists,
            USERS.name: users,
            TIME.name: time,
            fact.name: songplays,
        }
        report = _validate_tables(spark, tables)
        row_counts = {check.table_name: check.row_count for check in report.checks}
        run_concurrently(
            spark,
            *(
                partial(publish, spec, tables[spec.name], row_counts[spec.name])
                for spec in dimensions
            ),
        )
        publish(fact, songplays, report.plays)
    if database:
        lake.refresh(database)
    return report


def _build_catalog_tables(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the song and artist dimensions and the track lookup, checkpointed to avoid recomputation."""
    records = checkpoint(records)
    songs = checkpoint(build_song_dimension(records))
    artists = checkpoint(build_artist_dimension(records))
    return (
        songs,
        artists,
        broadcast_if_small(checkpoint(build_track_lookup(songs, artists))),
    )


def _validate_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> BuildReport:
    checks, matched_count = run_concurrently(
        spark,
        lambda: enforce_keys(
            {spec.name: (tables[spec.name], spec.key) for spec in STAR_TABLES}
        ),
        tables[SONGPLAYS.name].filter(all_not_null("song_id")).count,
    )
    report = BuildReport(checks, checks[-1].row_count, matched_count)
    log.info("%d of %d plays match the catalog", report.matched_plays, report.plays)
    return report
