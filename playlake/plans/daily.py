"""Incremental load of one day of raw log files into a lake built with `traced=True`."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.model.plays import (
    fact_to_play_events,
    deduplicate_plays,
    get_latest_user_rows,
    songplay_id,
    build_time_dimension,
    select_user_rows,
    with_fact_columns,
)
from playlake.model.specs import (
    RECENCY_COLUMNS,
    SONGPLAYS,
    TIME,
    SONGPLAYS_WITH_LINEAGE,
    USERS_WITH_LINEAGE,
    USERS,
)
from playlake.operators.joins import lookup, prefilter_by_keys, without
from playlake.parallel import run_concurrently
from playlake.plans.lake import Lake
from playlake.plans.loads import MonthlyLoadStats, compute_monthly_load_stats
from playlake.plans.upserts import differs, apply_row_changes, find_new_rows, upsert
from playlake.quality.gate import enforce_keys
from playlake.sources.quarantine import extract_malformed_lines
from playlake.sources.raw_zone import RawZone
from playlake.sources.scratch import checkpoint, staging

log = logging.getLogger(__name__)


def load_raw_day(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    day: date,
    database: str | None = None,
    *,
    tracks: DataFrame | None = None,
) -> list[MonthlyLoadStats]:
    """Load the log files for `day`, so the quarantine and tables match a full build of all files so far.

    The day's malformed lines are quarantined first. If its plays, merged with the existing ones, fail a key check,
    `QualityGateError` is raised and no table is modified. A day without files is a no-op. The load is idempotent
    and safe to rerun after a partial failure. If `database` is given, the tables are refreshed there afterwards.

    Daily loads never change the song catalog, so a multi-day run can compute `Lake.tracks` once and pass it as `tracks`.
    """
    lake, events = Lake(spark, lake_root), RawZone(spark, raw_root).events_of(day)
    for spec in (USERS_WITH_LINEAGE, SONGPLAYS_WITH_LINEAGE):
        lake.existing(spec).require_columns()
    if not events.inputFiles():
        log.warning("there are no log files of %s", day)
        return []
    with staging(spark) as stage:
        events, tracks = run_concurrently(
            spark,
            lambda: stage(events),
            lambda: lake.tracks() if tracks is None else tracks,
        )
        _, play_ids = run_concurrently(
            spark,
            lambda: lake.quarantine.add_day(extract_malformed_lines(events), day),
            lambda: stage(
                deduplicate_plays(events, ()).select(
                    songplay_id().alias("songplay_id"), *MONTH_COLUMNS
                )
            ),
        )
        load_stats = _merge_daily_plays(lake, events, play_ids, tracks, day)
    if database:
        lake.refresh(database)
    return load_stats


def _build_fact_rows(events: DataFrame, tracks: DataFrame) -> DataFrame:
    return with_fact_columns(deduplicate_plays(events), tracks).select(
        *SONGPLAYS_WITH_LINEAGE.schema.names
    )


def _merge_daily_plays(
    lake: Lake, events: DataFrame, play_ids: DataFrame, tracks: DataFrame, day: date
) -> list[MonthlyLoadStats]:
    """Merge the day's plays with existing rows that have the same IDs, validate the keys, and write the changes.

    An ID ends with the play's timestamp, so only the month partitions of the day's plays can contain a match.
    """
    fact = lake.table(SONGPLAYS_WITH_LINEAGE)
    time = lake.table(TIME)
    months = fact.spec.rows_per_partition(play_ids)
    if not months:
        return []
    candidates = prefilter_by_keys(fact.read(months), play_ids, SONGPLAYS.key)
    existing = checkpoint(
        lookup(candidates, play_ids.select(*SONGPLAYS.key), SONGPLAYS.key, "semi")
    )
    merged = checkpoint(
        _build_fact_rows(
            events.drop("file_date").unionByName(fact_to_play_events(existing)), tracks
        )
    )
    users = checkpoint(
        get_latest_user_rows(
            select_user_rows(merged.withColumnRenamed("session_id", "sessionid"))
        )
    )
    time_rows = build_time_dimension(merged)
    table_updates = (USERS, users), (TIME, time_rows), (SONGPLAYS, merged)
    enforce_keys({spec.name: (rows, spec.key) for spec, rows in table_updates})

    run_concurrently(
        lake.spark,
        lambda: upsert(
            lake.table(USERS_WITH_LINEAGE), users, replaces=_should_replace_user
        ),
        lambda: time.append(find_new_rows(time, time_rows)),
    )
    apply_row_changes(fact, *_diff_rows(existing, merged))
    return compute_monthly_load_stats(
        fact, without(merged, existing, SONGPLAYS.key), day
    )


def _diff_rows(before: DataFrame, after: DataFrame) -> list[DataFrame]:
    """Return the distinct rows only in `before` and those only in `after`, computed in a single pass."""
    is_old = F.col("_old")
    combined = before.withColumn("_old", F.lit(True)).unionByName(
        after.withColumn("_old", F.lit(False))
    )
    flagged = combined.groupBy(*before.columns).agg(
        F.bool_or(is_old).alias("_before"), F.bool_or(~is_old).alias("_after")
    )
    changed = checkpoint(flagged.filter(F.col("_before") != F.col("_after")))
    return [
        changed.filter(flag_col).select(*before.columns)
        for flag_col in ("_before", "_after")
    ]


def _should_replace_user(new: Column, old: Column) -> Column:
    """Return whether `new` differs from `old` and comes from a later play or a superseding record of the same play."""
    return differs(new, old) & (
        F.array(*(new[name] for name in RECENCY_COLUMNS))
        >= F.array(*(old[name] for name in RECENCY_COLUMNS))
    )
