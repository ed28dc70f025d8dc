"""Schemas, keys and partitioning of the curated tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null, stable_id
from playlake.sources.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    columns,
)
from playlake.sources.tables import TableSpec

# Log rows that match on these raw fields are duplicates of one play. The most selective column comes
# first, so that sorting by the key usually needs only one integer comparison.
PLAY_KEY = ("ts", "sessionid", "iteminsession", "userid")

# Columns that order a user's plays chronologically.
RECENCY_COLUMNS = ("ts", "sessionid", "iteminsession")

# Fact columns from which the songplay id is derived.
SONGPLAY_ID_COLUMNS = ("start_time", "session_id", "user_id")


def implied_songplay_id() -> Column:
    """Derive a fact row's id from `SONGPLAY_ID_COLUMNS`. The id is null if any of them is null."""
    return F.when(
        all_not_null(*SONGPLAY_ID_COLUMNS),
        stable_id("user_id", "session_id", F.unix_millis("start_time")),
    )


SONGS = TableSpec(
    "songs",
    columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE),
    key=("song_id",),
    partition_by=("year",),
)

ARTISTS = TableSpec(
    "artists",
    columns(
        artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
    ),
    key=("artist_id",),
)

USERS = TableSpec(
    "users",
    columns(user_id=INT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    key=("user_id",),
)

TIME = TableSpec(
    "time",
    columns(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    key=("start_time",),
    partition_by=MONTH_COLUMNS,
)

SONGPLAYS = TableSpec(
    "songplays",
    columns(
        songplay_id=TEXT,
        start_time=TIMESTAMP,
        user_id=INT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        session_id=LONG,
        location=TEXT,
        user_agent=TEXT,
        year=INT,
        month=INT,
    ),
    key=("songplay_id",),
    partition_by=MONTH_COLUMNS,
    implied=(("songplay_id", implied_songplay_id),),
)

# Listed in the order in which the tables are validated and published.
STAR_TABLES = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)

# Event columns that the fact table already stores, possibly renamed, or that are constant across plays.
_REDUNDANT_EVENT_COLUMNS = {*SONGPLAYS.schema.names, "sessionid", "useragent", "page"}

# Fact table for incremental jobs, extended with the remaining source event columns. These let a job detect
# redelivered plays, choose which duplicate to keep and match against a later catalog without rereading the old log.
SONGPLAYS_WITH_LINEAGE = TableSpec(
    "songplays",
    columns(
        SONGPLAYS.schema,
        **{
            field.name: field.dataType
            for field in EVENT_SCHEMA
            if field.name not in _REDUNDANT_EVENT_COLUMNS
        }
    ),
    key=("ts", "session_id", "iteminsession", "userid"),
    partition_by=MONTH_COLUMNS,
    implied=SONGPLAYS.implied,
)

# User dimension for incremental jobs, extended with the recency columns of each row's source play.
USERS_WITH_LINEAGE = TableSpec(
    "users",
    columns(USERS.schema, ts=LONG, sessionid=LONG, iteminsession=LONG),
    key=USERS.key,
)

STAR_TABLES_WITH_LINEAGE = (
    SONGS,
    ARTISTS,
    USERS_WITH_LINEAGE,
    TIME,
    SONGPLAYS_WITH_LINEAGE,
)
