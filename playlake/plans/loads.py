"""Incremental loads: apply one batch to a stored table without reprocessing the historical log."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import (
    MONTH_COLUMNS,
    epoch_ms_to_timestamp,
    month_parts,
)
from playlake.functions.keys import MATCH_KEYS, all_not_null
from playlake.model.plays import deduplicate_plays, with_fact_columns
from playlake.model.songs import match_tracks, build_song_dimension, with_match_keys
from playlake.model.specs import SONGPLAY_ID_COLUMNS, RECENCY_COLUMNS, SONGPLAYS
from playlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    has_broadcast_hint,
    hash_keys,
    prefilter_by_keys,
    filter_by_key_hashes,
)
from playlake.operators.ranking import first_per_key, nulls_last
from playlake.plans.upserts import apply_row_changes, find_new_rows, upsert
from playlake.sources.schemas import DATE, INT, LONG, columns
from playlake.sources.scratch import Materializer, checkpoint
from playlake.sources.tables import ParquetTable, Partition

LOAD_REPORT_SCHEMA = columns(
    file_date=DATE,
    year=INT,
    month=INT,
    added_plays=LONG,
    added_matched=LONG,
    stored_plays=LONG,
)


class MonthlyLoadStats(NamedTuple):
    """Row counts for one daily load into one monthly fact partition. Matches `LOAD_REPORT_SCHEMA`."""

    file_date: date
    year: int | None
    month: int | None
    added_plays: int
    added_matched: int
    stored_plays: int


def find_missing_plays(
    fact: ParquetTable,
    plays: DataFrame,
    tracks: DataFrame,
    materialize: Materializer = checkpoint,
    play_events: DataFrame | None = None,
) -> DataFrame:
    """Return fact rows, with lineage, for the `plays` not yet in `fact`. Appending only these makes a load idempotent.

    If the underlying `play_events` are given, keys and hot songs are read from them and `plays` is not materialized.
    """
    new_plays = find_new_rows(fact, plays, materialize, play_events)
    return with_fact_columns(new_plays, tracks, play_events).select(
        *fact.spec.schema.names
    )


def load_day(
    fact: ParquetTable, events: DataFrame, tracks: DataFrame, file_date: date
) -> list[MonthlyLoadStats]:
    """Append one file date's new plays to a fact table with lineage, by play month. Existing rows are not modified."""
    fact.require_columns()
    daily_events = events.filter(F.col("file_date") == file_date)
    if not has_broadcast_hint(tracks):
        # One day references only a small subset of a large catalog, so prefilter it to reduce the shuffle.
        key_hashes = checkpoint(
            hash_keys(with_match_keys(daily_events), MATCH_KEYS, tracks).distinct()
        )
        if fits_broadcast(key_hashes):
            tracks = filter_by_key_hashes(tracks, F.broadcast(key_hashes), MATCH_KEYS)
    plays = deduplicate_plays(daily_events)
    new_plays = checkpoint(find_missing_plays(fact, plays, tracks))
    fact.append(new_plays)
    return compute_monthly_load_stats(fact, new_plays, file_date)


def compute_monthly_load_stats(
    fact: ParquetTable, new_plays: DataFrame, file_date: date
) -> list[MonthlyLoadStats]:
    """Return per-month load statistics for `new_plays`, which must already be appended to `fact`."""
    count_rows = (
        new_plays.groupBy(*MONTH_COLUMNS)
        .agg(F.count("*"), F.count("song_id"))
        .collect()
    )
    added_by_month = {
        (year, month): added_counts for year, month, *added_counts in count_rows
    }
    total_by_month = fact.spec.rows_per_partition(fact.read(added_by_month))
    return [
        MonthlyLoadStats(
            file_date, *month, *added_by_month[month], total_by_month[month]
        )
        for month in added_by_month
    ]


def deduplicate_by_id(songplays: DataFrame) -> DataFrame:
    """Keep the first fact row for each id so that the id can be used as a merge key.

    The id makes up half of the shuffle volume, so its component columns replace it when they are all present.
    """
    value_columns = [
        name for name in SONGPLAYS.schema.names if name not in SONGPLAYS.key
    ]
    id_parts = {
        f"_{name}": F.when(F.isnull("songplay_id"), F.col(name))
        for name in SONGPLAY_ID_COLUMNS
    }
    deduplicated_df = first_per_key(
        SONGPLAYS.packed(songplays).withColumns(id_parts),
        [*id_parts, *SONGPLAYS.key],
        nulls_last(value_columns),
    )
    return SONGPLAYS.unpacked(deduplicated_df.drop(*id_parts))


def merge_plays(fact: ParquetTable, songplays: DataFrame) -> DataFrame:
    """Upsert rows into a fact table with unique ids, updating redelivered plays and inserting new ones."""
    fact.require_columns()
    source_df = checkpoint(deduplicate_by_id(songplays))
    return upsert(fact, source_df, within=_get_candidate_partitions(source_df))


def merge_users(users: ParquetTable, updates: DataFrame) -> DataFrame:
    """Upsert users with lineage. An existing row is replaced only by one from a strictly later play."""

    def is_newer(new: Column, old: Column) -> Column:
        return F.array(*(new[name] for name in RECENCY_COLUMNS)) > F.array(
            *(old[name] for name in RECENCY_COLUMNS)
        )

    users.require_columns()
    return upsert(
        users, checkpoint(updates.filter(all_not_null("user_id"))), replaces=is_newer
    )


def merge_songs(songs: ParquetTable, records: DataFrame) -> DataFrame:
    """Upsert a batch of catalog records. A song with a corrected year moves to its new partition."""
    return upsert(songs, checkpoint(build_song_dimension(records)))


def rematch_unmatched_plays(fact: ParquetTable, tracks: DataFrame) -> DataFrame:
    """Backfill catalog ids for unmatched plays in a fact table with lineage, and return the newly matched plays.

    Plays that already have ids are left unchanged, regardless of `tracks`.
    """
    fact.require_columns()
    unmatched_df = fact.read().filter(F.isnull("song_id")).drop("song_id", "artist_id")
    tracks = broadcast_if_small(checkpoint(tracks))
    if not has_broadcast_hint(tracks):
        unmatched_df = prefilter_by_keys(
            with_match_keys(unmatched_df), tracks, MATCH_KEYS
        ).drop(*MATCH_KEYS)
    matched_df = checkpoint(match_tracks(unmatched_df, tracks, "inner"))
    apply_row_changes(fact, leaving=matched_df, arriving=matched_df)
    return matched_df


def _get_candidate_partitions(songplays: DataFrame) -> set[Partition]:
    """Return every partition that could contain one of the ids in `songplays`.

    An id ends with the play's timestamp, which determines the month. However, null components are skipped,
    so a play with no timestamp can collide with one whose timestamp equals its last non-null component.
    """
    fallback_time = epoch_ms_to_timestamp(F.coalesce("session_id", "user_id"))
    plays_with_month = songplays.withColumns(
        month_parts(F.coalesce("start_time", fallback_time))
    )
    return {*SONGPLAYS.rows_per_partition(plays_with_month), (None, None)}
