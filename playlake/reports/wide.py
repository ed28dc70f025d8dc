"""A denormalized plays table that dashboards can query without joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS, calendar_parts
from playlake.model.plays import TRACK_ATTRIBUTES, songplay_id
from playlake.model.songs import match_tracks
from playlake.model.star import Star
from playlake.operators.joins import broadcast_if_small, lookup
from playlake.sources.schemas import INT, TEXT, TIMESTAMP, columns
from playlake.sources.scratch import checkpoint
from playlake.sources.tables import TableSpec

WIDE_PLAYS = TableSpec(
    "plays_wide",
    columns(
        songplay_id=TEXT,
        start_time=TIMESTAMP,
        user_id=INT,
        level_at_play=TEXT,
        listener_location=TEXT,
        hour=INT,
        week=INT,
        weekday=INT,
        gender=TEXT,
        current_level=TEXT,
        title=TEXT,
        release_year=INT,
        artist_name=TEXT,
        artist_location=TEXT,
        year=INT,
        month=INT,
    ),
    partition_by=MONTH_COLUMNS,
)


def build_wide_plays(star: Star) -> DataFrame:
    """Enrich every play with song, artist, user and calendar attributes. Null keys yield null attributes.

    Joining the fact table to four dimensions would shuffle all plays four more times. Instead, song and artist
    attributes are pre-joined to the tracks used for catalog matching, and calendar columns are derived inline.
    """
    songs = star.songs.select("song_id", "title", F.col("year").alias("release_year"))
    artists = star.artists.selectExpr(
        "artist_id", "name AS artist_name", "location AS artist_location"
    )
    users = checkpoint(
        star.users.select("user_id", "gender", F.col("level").alias("current_level"))
    )
    tracks = checkpoint(
        lookup(lookup(star.tracks, songs, ["song_id"]), artists, ["artist_id"])
    )
    plays = lookup(
        star.plays(*TRACK_ATTRIBUTES, "level", "location"),
        broadcast_if_small(users),
        ["user_id"],
    )
    return (
        match_tracks(plays, broadcast_if_small(tracks), demand=star.deliveries)
        .withColumns({"songplay_id": songplay_id(), **calendar_parts("start_time")})
        .withColumnsRenamed({"level": "level_at_play", "location": "listener_location"})
        .select(*WIDE_PLAYS.schema.names)
    )
