"""Queries on how the play log matches the catalog, run against the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.instants import MONTH_COLUMNS
from playlake.matching.coverage import (
    find_heavy_hitter_tracks,
    match_rate,
    count_unmatched_by_reason,
    find_uncataloged_tracks,
)
from playlake.matching.identity import resolve_artist_identities
from playlake.matching.tolerant import fuzzy_match_songs
from playlake.model.star import Star
from playlake.sources.archive import read_archive


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of plays that match a catalog song."""
    return match_rate(Star.from_archive(spark, data_dir).demand())


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched plays by month and reason."""
    star = Star.from_archive(spark, data_dir)
    return count_unmatched_by_reason(star.demand(*MONTH_COLUMNS), star.measured_tracks)


def missing_catalog_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that are missing from the catalog."""
    star = Star.from_archive(spark, data_dir)
    return find_uncataloged_tracks(star.plays("song", "artist"), star.records)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks that account for at least 0.1% of plays. Despite its name, `estimated_plays` is exact."""
    tracks = find_heavy_hitter_tracks(
        Star.from_archive(spark, data_dir).plays("song", "artist")
    )
    return tracks.withColumnRenamed("plays", "estimated_plays")


def tolerant_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog song for unmatched plays that have a fuzzy match."""
    star = Star.from_archive(spark, data_dir)
    return fuzzy_match_songs(star.demand(), star.songs, star.records)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are connected by shared names."""
    return resolve_artist_identities(read_archive(spark, data_dir, "song_records"))
