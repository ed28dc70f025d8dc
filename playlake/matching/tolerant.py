"""Fuzzy matching for plays that fail the exact match due to typos, whitespace, artist aliases or duration drift.

The search finds every qualifying match without cross-joining an artist's plays and songs. Titles are
compared only if they share the blocking keys: an artist credit, a duration bucket and a title segment.
The closest duration is then found with a sorted window instead of a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.edits import MAX_EDITS, pieces, probe_hashes
from playlake.functions.keys import all_not_null
from playlake.functions.text import lower_trim
from playlake.matching.identity import artist_credits
from playlake.model.plays import TRACK_ATTRIBUTES
from playlake.operators.joins import lookup, tiled_join
from playlake.operators.ranking import first_per_key
from playlake.sources.scratch import stage

MAX_DURATION_DIFF_SECONDS = 2.0
_DURATION_BUCKET_SECONDS = 8


def fuzzy_match_songs(
    play_counts: DataFrame, songs: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the best match, if any, for each unmatched track in `Star.demand`, with edit distance and play count.

    A song qualifies if its artist has ever been credited under the play's artist name, its duration is within
    two seconds and its title is within two edits. Candidates rank by edit distance, duration difference, then song id.
    """
    hubs = stage(_assign_credit_hubs(artist_credits(records)))
    unmatched_tracks = stage(_unmatched_tracks_by_hub(play_counts, hubs))
    candidate_songs = stage(_candidate_songs_by_hub(songs, hubs))
    title_matches = lookup(
        unmatched_tracks,
        _find_similar_titles(unmatched_tracks, candidate_songs),
        ["hub", "band", "heard"],
        "inner",
    )
    matches = _find_closest_durations(title_matches, candidate_songs)
    best_matches = first_per_key(
        matches, TRACK_ATTRIBUTES, ["edits", "seconds_apart", "song_id"]
    )
    return best_matches.select(*TRACK_ATTRIBUTES, "song_id", "edits", "plays")


def _assign_credit_hubs(credits: DataFrame) -> DataFrame:
    """Assign each (artist id, credit) pair a join key, `hub`: whichever of the two appears in more pairs.

    Joining plays to songs on the hub limits fan-out. An id with a thousand credits does not replicate
    its songs, and a credit shared by a thousand ids does not replicate its plays.
    """
    credits_per_id = credits.groupBy("artist_id").agg(F.count("*").alias("credits"))
    ids_per_credit = credits.groupBy("credit").agg(F.count("*").alias("ids"))
    id_key, credit_key = (
        F.concat(F.lit(f"{name} "), name) for name in ("artist_id", "credit")
    )
    hub = F.when(F.col("credits") >= F.col("ids"), id_key).otherwise(credit_key)
    with_counts = lookup(
        lookup(credits, credits_per_id, ["artist_id"], nulls_match=True),
        ids_per_credit,
        ["credit"],
        nulls_match=True,
    )
    return with_counts.select("artist_id", "credit", hub.alias("hub"))


def _unmatched_tracks_by_hub(play_counts: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the distinct unmatched tracks, with one row per hub of their artist credit."""
    tracks = play_counts.filter(
        ~all_not_null("song_id") & all_not_null(*TRACK_ATTRIBUTES)
    ).select(*TRACK_ATTRIBUTES, "plays")
    keyed_tracks = tracks.withColumns(
        {
            "credit": lower_trim("artist"),
            "heard": lower_trim("song"),
            "band": _duration_bucket(F.col("length")),
        }
    )
    return lookup(
        keyed_tracks, hubs.select("credit", "hub").distinct(), ["credit"], "inner"
    ).drop("credit")


def _candidate_songs_by_hub(songs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return candidate songs, with one row per artist hub and duration bucket within the match tolerance."""
    tolerance = MAX_DURATION_DIFF_SECONDS + 0.001
    buckets = F.array_distinct(
        F.array(
            _duration_bucket(F.col("duration") - tolerance),
            _duration_bucket(F.col("duration") + tolerance),
        )
    )
    valid_songs = songs.filter(all_not_null("title", "duration"))
    return (
        lookup(
            valid_songs,
            hubs.select("artist_id", "hub").distinct(),
            ["artist_id"],
            "inner",
        )
        .groupBy("hub", lower_trim("title").alias("title"), "duration")
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("band", F.explode(buckets))
    )


def _find_similar_titles(
    unmatched_tracks: DataFrame, candidate_songs: DataFrame
) -> DataFrame:
    """Return catalog titles within `MAX_EDITS` of each logged title (`heard`), per hub and duration bucket."""
    logged_titles = (
        unmatched_tracks.select("hub", "band", "heard")
        .distinct()
        .withColumn("piece", F.explode(probe_hashes(F.col("heard"))))
    )
    catalog_titles = (
        candidate_songs.select("hub", "band", "title")
        .distinct()
        .withColumn("piece", F.explode(pieces(F.col("title"))))
    )
    return (
        tiled_join(logged_titles, catalog_titles, ["piece", "hub", "band"])
        .select(
            "hub",
            "band",
            "heard",
            "title",
            F.levenshtein("heard", "title", MAX_EDITS).alias("edits"),
        )
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _find_closest_durations(
    title_matches: DataFrame, candidate_songs: DataFrame
) -> DataFrame:
    """For each track and candidate title, return the nearest shorter and longer songs within the duration tolerance."""
    partition_columns = ["hub", "band", "title"]
    catalog_rows = candidate_songs.select(
        *partition_columns,
        F.col("duration").alias("length"),
        F.struct("duration", "song_id").alias("listed"),
    )
    windows = (
        Window.partitionBy(*partition_columns).orderBy(
            direction("length"), F.isnull("listed")
        )
        for direction in (F.asc, F.desc)
    )
    neighbours = [
        F.last("listed", True).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for window in windows
    ]
    return (
        title_matches.unionByName(catalog_rows, allowMissingColumns=True)
        .withColumn("neighbours", F.array(*neighbours))
        .filter(~all_not_null("listed"))
        .select(*TRACK_ATTRIBUTES, "plays", "edits", F.inline("neighbours"))
        .withColumn("seconds_apart", F.abs(F.col("duration") - F.col("length")))
        .filter(F.col("seconds_apart") <= MAX_DURATION_DIFF_SECONDS)
    )


def _duration_bucket(seconds: Column) -> Column:
    return F.rint(seconds / _DURATION_BUCKET_SECONDS) + 0.0
