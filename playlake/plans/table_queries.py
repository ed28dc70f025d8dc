"""Write and update individual tables in the scratch directory, using the archive in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null
from playlake.model.plays import (
    deduplicate_plays,
    extract_play_events,
    build_songplay_fact,
    build_traced_users,
)
from playlake.model.songs import build_artist_dimension, build_track_lookup
from playlake.model.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    SONGPLAYS_WITH_LINEAGE,
    USERS_WITH_LINEAGE,
    USERS,
)
from playlake.model.star import Star
from playlake.operators.diff import find_changed_rows
from playlake.operators.joins import without
from playlake.plans.erasure import find_dormant_users, erase_users
from playlake.plans.lake import count_partition_rows, compare_partition_counts
from playlake.plans.loads import (
    LOAD_REPORT_SCHEMA,
    merge_songs,
    merge_users,
    load_day,
    merge_plays,
    deduplicate_by_id,
    rematch_unmatched_plays,
)
from playlake.plans.upserts import MOVED, UNCHANGED, UPDATED, with_change_type
from playlake.sources.archive import list_delivery_dates, read_archive
from playlake.sources.literals import create_literal_df
from playlake.sources.scratch import checkpoint, make_scratch_path
from playlake.sources.tables import ParquetTable, create_scratch_table
from playlake.sources.versions import VersionedTable


def write_songs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs table partitioned by release year and read it back."""
    return create_scratch_table(SONGS, Star.from_archive(spark, data_dir).songs).read()


def replace_users_compacted(
    spark: SparkSession, data_dir: str, max_files: int = 1
) -> DataFrame:
    """Write the users table, fully overwrite it from the incremental log, and read it back."""
    users = ParquetTable(spark, make_scratch_path(spark, USERS.name), USERS)
    for log_name in ("log_events", "log_increment"):
        users.overwrite(
            Star.from_archive(spark, data_dir, events=log_name).users, max_files
        )
    users_df = users.read()
    return users_df.withColumn("data_files", F.lit(len(users_df.inputFiles())))


def overwrite_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite fact partitions with the plays from the incremental log, then summarize each month.

    This shows how a partition overwrite differs from a merge: one late-arriving play replaces its entire month.
    """
    base_df, incremental_df = _build_base_and_incremental_facts(spark, data_dir)
    fact = create_scratch_table(SONGPLAYS, base_df)
    fact.overwrite(incremental_df)
    return (
        fact.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("plays"),
            F.count("song_id").alias("matched_plays"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def scan_one_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 9
) -> DataFrame:
    """Write the full fact table and read one month without scanning the other partitions."""
    return create_scratch_table(
        SONGPLAYS, Star.from_archive(spark, data_dir).songplays
    ).read([(year, month)])


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, load the incremental log one day at a time, and return the load statistics."""
    star = Star.from_archive(spark, data_dir)
    incremental_events = read_archive(spark, data_dir, "log_increment")
    tracks = star.measured_tracks
    fact = create_scratch_table(SONGPLAYS_WITH_LINEAGE, star.traced_plays(tracks))
    load_stats = [
        stats
        for day in list_delivery_dates(incremental_events)
        for stats in load_day(fact, incremental_events, tracks, day)
    ]
    return create_literal_df(spark, load_stats, LOAD_REPORT_SCHEMA)


def merge_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, merge the incremental log by play id, and return each row with its change type."""
    base_df, incremental_df = _build_base_and_incremental_facts(spark, data_dir)
    fact = create_scratch_table(SONGPLAYS, deduplicate_by_id(base_df))
    changes = merge_plays(fact, incremental_df)
    return with_change_type(fact, changes).replace(MOVED, UPDATED, subset="change_type")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table, upsert from the incremental log only, and return each row with its change type."""
    base_users = build_traced_users(read_archive(spark, data_dir, "log_events")).filter(
        all_not_null("user_id")
    )
    users = create_scratch_table(USERS_WITH_LINEAGE, base_users)
    changes = merge_users(
        users, build_traced_users(read_archive(spark, data_dir, "log_increment"))
    )
    return (
        with_change_type(users, changes)
        .select(*USERS.schema.names, F.col("ts").alias("last_ts"), "change_type")
        .replace({UPDATED: "replaced", UNCHANGED: "kept"}, subset="change_type")
    )


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs table, upsert the catalog updates, and return each row with its change type."""
    songs = create_scratch_table(SONGS, Star.from_archive(spark, data_dir).songs)
    return with_change_type(
        songs, merge_songs(songs, read_archive(spark, data_dir, "song_updates"))
    )


def artists_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish versions of the artists table before and after the catalog updates, and return their diff."""
    records, updates = (
        read_archive(spark, data_dir, name) for name in ("song_records", "song_updates")
    )
    artists = VersionedTable(spark, make_scratch_path(spark, ARTISTS.name), ARTISTS)
    old_version = artists.publish(build_artist_dimension(records))
    new_version = artists.publish(build_artist_dimension(records.unionByName(updates)))
    return find_changed_rows(
        artists.read(old_version), artists.read(new_version), ARTISTS.key
    )


def rematch_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and return the plays whose song and artist ids are backfilled from the catalog updates."""
    star = Star.from_archive(spark, data_dir)
    updates = Star.from_archive(spark, data_dir, records="song_updates")
    fact = create_scratch_table(
        SONGPLAYS_WITH_LINEAGE, star.traced_plays(star.bounded_tracks)
    )
    songs = without(star.songs, updates.songs, SONGS.key).unionByName(updates.songs)
    tracks = build_track_lookup(
        songs, build_artist_dimension(star.records.unionByName(updates.records))
    )
    return rematch_unmatched_plays(fact, tracks).select(
        "songplay_id", "start_time", "user_id", "song_id", "artist_id"
    )


def purge_dormant_users(
    spark: SparkSession, data_dir: str, since: date = date(2026, 10, 1)
) -> DataFrame:
    """Write the users and fact tables, delete users with no play on or after `since`, and compare partition sizes."""
    star = Star.from_archive(spark, data_dir)
    users = create_scratch_table(USERS, star.users)
    fact = create_scratch_table(SONGPLAYS, star.songplays)

    def get_row_counts() -> DataFrame:
        return count_partition_rows(
            (table.spec, table.read()) for table in (users, fact)
        )

    before_counts = checkpoint(get_row_counts())
    # Dormant users are derived from the fact table, so purge it last: a retry after a partial run still finds them.
    erase_users(find_dormant_users(fact.read(), since), users, fact)
    return compare_partition_counts(before_counts, get_row_counts())


def _build_base_and_incremental_facts(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Build fact rows for the base and incremental logs using a shared track lookup."""
    tracks = Star.from_archive(spark, data_dir).measured_tracks
    logs = (
        read_archive(spark, data_dir, name) for name in ("log_events", "log_increment")
    )
    return [
        build_songplay_fact(
            deduplicate_plays(log, to_match=tracks), tracks, extract_play_events(log)
        )
        for log in logs
    ]
