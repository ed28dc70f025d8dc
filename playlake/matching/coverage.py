"""Exact-match coverage of plays against the catalog, and diagnostics for unmatched plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import MATCH_KEYS, match_keys, all_not_null
from playlake.functions.text import lower_trim
from playlake.operators.joins import lookup
from playlake.sources.scratch import checkpoint

# Mismatch reasons in order of precedence, each with the join keys on which a trimmed play still matches a track.
_NEAR_MISS_JOIN_KEYS = {
    "outer_spaces": MATCH_KEYS,
    "duration_differs": ("title_key", "artist_key"),
    "artist_differs": ("title_key", "duration_key"),
    "title_differs": ("artist_key", "duration_key"),
}
_TRACK_KEY = ("artist_key", "title_key")


def count_plays_by_song(songplays: DataFrame) -> DataFrame:
    """Count `plays` per `song_id` in the fact table, including the null id."""
    return songplays.groupBy("song_id").agg(F.count("*").alias("plays"))


def match_rate(play_counts: DataFrame) -> DataFrame:
    """Aggregate counts of `plays` with their `song_id` into one row: total plays, matched plays and match rate."""
    total_plays = F.zeroifnull(F.sum("plays"))
    matched_plays = F.zeroifnull(F.sum(F.when(all_not_null("song_id"), F.col("plays"))))
    rate = F.try_divide(matched_plays, total_plays)
    return play_counts.agg(
        total_plays.alias("plays"),
        matched_plays.alias("matched_plays"),
        rate.alias("match_rate"),
    )


def count_unmatched_by_reason(
    monthly_play_counts: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count unmatched plays by month and reason, assigning each play to the first reason that applies."""
    trimmed_keys = match_keys(F.trim("song"), F.trim("artist"), "length")
    unmatched = monthly_play_counts.filter(~all_not_null("song_id")).withColumns(
        trimmed_keys
    )
    for reason, join_keys in _NEAR_MISS_JOIN_KEYS.items():
        unmatched = lookup(
            unmatched,
            tracks.select(*join_keys).distinct().withColumn(reason, F.lit(reason)),
            join_keys,
        )
    reason = F.coalesce(
        F.when(~all_not_null(*MATCH_KEYS), "missing_field"),
        *_NEAR_MISS_JOIN_KEYS,
        F.lit("not_in_catalog"),
    )
    return unmatched.groupBy(*MONTH_COLUMNS, reason.alias("reason")).agg(
        F.sum("plays").alias("plays")
    )


def find_uncataloged_tracks(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Return play statistics for each artist and title pair missing from the catalog, ignoring ids and duration."""
    catalog_keys = (
        records.select(lower_trim("artist_name"), lower_trim("title"))
        .toDF(*_TRACK_KEY)
        .distinct()
    )
    keyed_plays = plays.withColumns(
        {"artist_key": lower_trim("artist"), "title_key": lower_trim("song")}
    )
    track_stats = (
        keyed_plays.filter(all_not_null("song", "artist"))
        .groupBy(*_TRACK_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.max("start_time").alias("last_played"),
        )
    )
    return lookup(track_stats, catalog_keys, _TRACK_KEY, "anti")


def find_heavy_hitter_tracks(
    plays: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Return tracks, cataloged or not, with at least `1 / share_denominator` of the plays that have a song and artist.

    Counts are exact: partial aggregation collapses hot keys before the shuffle, so a sketch would save little.
    """
    keyed_plays = (
        plays.filter(all_not_null("song", "artist"))
        .select(F.lower("artist"), F.lower("song"))
        .toDF(*_TRACK_KEY)
    )
    counts = checkpoint(
        keyed_plays.groupBy(*_TRACK_KEY).agg(F.count("*").alias("plays"))
    )
    return counts.filter(
        F.col("plays") * share_denominator >= counts.agg(F.sum("plays")).scalar()
    )
