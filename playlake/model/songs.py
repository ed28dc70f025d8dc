"""Catalog transformations: the song and artist dimensions, and the lookup that matches plays to songs.

Conflicting records are deduplicated by keeping one whole record under a total order. Values are never
merged across records, and results do not depend on row order or duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import MATCH_KEYS, match_keys, all_not_null
from playlake.functions.text import blank_to_null
from playlake.operators.joins import (
    find_hot_keys,
    has_broadcast_hint,
    lookup,
    estimate_row_bytes,
    salted_lookup,
)
from playlake.operators.ranking import first_per_key, nulls_last


def song_attributes() -> dict[str, Column]:
    """Return expressions for the cleaned song columns. Suppliers send a year of zero or less when it is unknown."""
    return {
        "title": F.trim("title"),
        "artist_id": F.col("artist_id"),
        "year": F.when(F.col("year") > 0, F.col("year")),
        "duration": F.col("duration"),
    }


def artist_attributes() -> dict[str, Column]:
    """Return expressions for the cleaned artist columns."""
    return {
        "name": F.trim("artist_name"),
        "location": blank_to_null("artist_location"),
        "latitude": F.col("artist_latitude"),
        "longitude": F.col("artist_longitude"),
    }


def build_song_dimension(records: DataFrame) -> DataFrame:
    """Return the first cleaned record per non-null song id, ordered by title, artist, year and duration."""
    attributes = song_attributes()
    candidates = (
        records.filter(all_not_null("song_id"))
        .withColumns(attributes)
        .select("song_id", *attributes)
    )
    return first_per_key(candidates, ["song_id"], nulls_last(list(attributes)))


def build_artist_dimension(records: DataFrame) -> DataFrame:
    """Return one row per artist id, preferring records with a location, then ordering by name.

    A null id is kept as one artist so that the key check detects corrupt records.
    """
    attributes = artist_attributes()
    candidates = records.withColumns(attributes).select("artist_id", *attributes)
    order = [
        F.isnull("location"),
        F.asc_nulls_first("name"),
        *nulls_last(["location", "latitude", "longitude"]),
    ]
    return first_per_key(candidates, ["artist_id"], order)


def build_track_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one song id and artist id per match key, so that the join never duplicates a play.

    Only the artist name stored in the dimension can match. For reissues, the lowest song id is kept.
    """
    songs_with_artists = lookup(
        songs, artists.select("artist_id", "name"), ["artist_id"], "inner"
    )
    tracks = songs_with_artists.withColumns(
        match_keys("title", "name", "duration")
    ).select(*MATCH_KEYS, "song_id", "artist_id")
    return first_per_key(tracks, MATCH_KEYS, ["song_id"])


def max_track_bytes(records: DataFrame) -> int:
    """Return an upper bound on the size of the track lookup in bytes, using one scan of `records`.

    Each track comes from a distinct record, except for the artist name, which may be the longest
    one for that artist. Lowercasing can grow a string by at most 50%.
    """
    track_fields = records.select(
        "title", "artist_name", "duration", "song_id", "artist_id"
    )
    name_bytes = F.zeroifnull(F.octet_length("artist_name"))
    total_bytes = F.sum(estimate_row_bytes(track_fields) - name_bytes) + F.count(
        "*"
    ) * F.max(name_bytes)
    return (
        track_fields.groupBy("artist_id")
        .agg(total_bytes.alias("total"))
        .agg(F.zeroifnull(F.sum("total")))
        .first()[0]
        * 3
        // 2
    )


def with_match_keys(plays: DataFrame) -> DataFrame:
    """Add the join keys derived from a play's song, artist and length."""
    return plays.withColumns(match_keys("song", "artist", "length"))


def match_tracks(
    plays: DataFrame,
    tracks: DataFrame,
    how: str = "left",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join plays to tracks on song, artist and length. By default, unmatched plays get null track columns.

    Unless `tracks` has a broadcast hint, hot keys are salted to avoid skew. They are detected in
    `plays`, or in `demand` if it is passed as a cheaper source to scan.
    """
    keyed_plays = with_match_keys(plays)
    if has_broadcast_hint(tracks):
        return lookup(keyed_plays, tracks, MATCH_KEYS, how).drop(*MATCH_KEYS)
    hot_keys = find_hot_keys(
        keyed_plays if demand is None else with_match_keys(demand), MATCH_KEYS
    )
    return salted_lookup(
        keyed_plays, tracks, MATCH_KEYS, how, by=("ts", "userid"), hot=hot_keys
    ).drop(*MATCH_KEYS)
