"""Event log transformations: deduplicated plays, the user and time dimensions, and the songplay fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import (
    calendar_parts,
    epoch_ms_to_timestamp,
    month_parts,
)
from playlake.functions.keys import integer_id, stable_id
from playlake.model.songs import match_tracks
from playlake.model.specs import (
    PLAY_KEY,
    RECENCY_COLUMNS,
    SONGPLAYS,
    USERS_WITH_LINEAGE,
    USERS,
)
from playlake.operators.joins import has_broadcast_hint
from playlake.operators.ranking import first_per_key, first_per_key_in_place, nulls_last
from playlake.sources.schemas import EVENT_SCHEMA

PLAY_PAGE = "NextSong"

# Non-key columns of a play event.
ATTRIBUTES = tuple(name for name in EVENT_SCHEMA.names if name not in PLAY_KEY)
TRACK_ATTRIBUTES = ("song", "artist", "length")
USER_ATTRIBUTES = ("firstname", "lastname", "gender", "level")

# When duplicates of a play conflict, keep the first row ordered by these columns.
_DEDUP_ORDER = (*ATTRIBUTES, "file_date")


def is_well_formed() -> Column:
    return F.col("corrupt_record").isNull()


def is_play_page() -> Column:
    return F.col("page") == PLAY_PAGE


def is_logged_in() -> Column:
    """Check for a non-blank user id, since the `auth` field is not reliable."""
    return F.trim("userid") != ""


def is_play() -> Column:
    """Check whether a log row is a play: a well-formed song event from a logged-in user."""
    return is_well_formed() & is_play_page() & is_logged_in()


def songplay_id() -> Column:
    """Return a play's surrogate key. It excludes `iteminsession`, so distinct plays can collide."""
    return stable_id("user_id", "sessionid", "ts")


def with_identity_columns(events: DataFrame) -> DataFrame:
    """Add the fact table's user_id, session_id, start_time, year and month columns.

    An invalid user id or timestamp becomes null, which the key checks then report.
    """
    identity_columns = {
        "user_id": integer_id(F.col("userid")),
        "session_id": F.col("sessionid"),
        "start_time": epoch_ms_to_timestamp(F.col("ts")),
    }
    return events.withColumns(identity_columns).withColumns(month_parts("start_time"))


def extract_play_events(events: DataFrame) -> DataFrame:
    """Return all play events, including duplicates. This is sufficient for distinct aggregations."""
    return with_identity_columns(events.filter(is_play()))


def deduplicate_plays(
    events: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    *,
    earliest_file_wins: bool = False,
    to_match: DataFrame | None = None,
) -> DataFrame:
    """Return one row per play, with its key, identity columns and the `attributes` of its first-ranked event.

    This is the only shuffle of the full log, so request only the attributes you need. Columns after the
    last of them in the deduplication order cannot affect the result and are pruned from the scan.

    If the plays will be joined to a track lookup, pass it as `to_match`. When it is not broadcast, that
    join becomes the only full shuffle, and only plays with duplicates are shuffled here.
    """
    order = _tiebreak_columns(attributes)
    if earliest_file_wins:
        order = ["file_date", *(name for name in order if name != "file_date")]
    play_events = events.filter(is_play()).select(*PLAY_KEY, *order)
    deduplicate = (
        first_per_key
        if to_match is None or has_broadcast_hint(to_match)
        else first_per_key_in_place
    )
    plays = (
        deduplicate(play_events, PLAY_KEY, nulls_last(order))
        if order
        else play_events.distinct()
    )
    return with_identity_columns(plays.select(*PLAY_KEY, *attributes))


def select_user_rows(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Project each play to the `USERS_WITH_LINEAGE` schema, plus `extra_columns`."""
    return plays.select(
        "user_id", *USER_ATTRIBUTES, *RECENCY_COLUMNS, *extra_columns
    ).toDF(*USERS_WITH_LINEAGE.schema.names, *extra_columns)


def get_latest_user_rows(user_rows: DataFrame, *group_by: str) -> DataFrame:
    """Return the latest row per user and any `group_by` columns. User attributes break ties."""
    attributes = [name for name in USERS.schema.names if name not in USERS.key]
    return first_per_key(
        user_rows, [*USERS.key, *group_by], [*_latest_first(), *nulls_last(attributes)]
    )


def build_traced_users(events: DataFrame) -> DataFrame:
    """Return each user as of their latest play, with lineage columns. Nulls are not filled from older plays.

    Selecting the latest play and deduplicating it in one step avoids shuffling the full log.
    """
    tiebreakers = _tiebreak_columns(USER_ATTRIBUTES)
    play_events = events.filter(is_play()).select(*PLAY_KEY, *tiebreakers)
    latest_per_raw_id = first_per_key(
        play_events, ["userid"], [*_latest_first(), *nulls_last(tiebreakers)]
    )
    return get_latest_user_rows(
        select_user_rows(with_identity_columns(latest_per_raw_id))
    )


def build_user_dimension(events: DataFrame) -> DataFrame:
    """Return one row per user id with plays, including a null id, as of the user's latest play."""
    return build_traced_users(events).select(*USERS.schema.names)


def build_time_dimension(plays: DataFrame) -> DataFrame:
    """Return the UTC calendar fields for each distinct `start_time`."""
    return (
        plays.select("start_time").distinct().withColumns(calendar_parts("start_time"))
    )


def with_fact_columns(
    plays: DataFrame, tracks: DataFrame, demand: DataFrame | None = None
) -> DataFrame:
    """Add the remaining fact columns to `plays`, keeping the raw fields needed for lineage."""
    # Recompute the identity columns after the join so they are not shuffled along with the raw fields.
    matched = with_identity_columns(match_tracks(plays, tracks, demand=demand))
    return matched.withColumns(
        {"songplay_id": songplay_id(), "user_agent": F.col("useragent")}
    )


def build_songplay_fact(
    plays: DataFrame, tracks: DataFrame, demand: DataFrame | None = None
) -> DataFrame:
    """Return exactly one row per play, with a stable id and the catalog ids where a track matches."""
    return with_fact_columns(plays, tracks, demand).select(*SONGPLAYS.schema.names)


def fact_to_play_events(fact_with_lineage: DataFrame) -> DataFrame:
    """Reconstruct the source log events from a fact table with lineage columns."""
    events = fact_with_lineage.withColumnsRenamed(
        {"session_id": "sessionid", "user_agent": "useragent"}
    )
    constants = {"page": F.lit(PLAY_PAGE), "corrupt_record": F.lit(None).cast("string")}
    return events.withColumns(constants).select(*EVENT_SCHEMA.names, "corrupt_record")


def _tiebreak_columns(attributes: Sequence[str]) -> list[str]:
    return list(
        _DEDUP_ORDER[
            : max((_DEDUP_ORDER.index(name) + 1 for name in attributes), default=0)
        ]
    )


def _latest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]
