"""Registry of the queries, reports and streaming jobs that the CLI can run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.learning import affinity
from playlake.learning import queries as learning
from playlake.matching import coverage
from playlake.matching import queries as matching
from playlake.model import queries as model
from playlake.model.specs import ARTISTS, SONGPLAYS, SONGS
from playlake.plans import build_queries, table_queries
from playlake.quality import queries as quality
from playlake.quality import star_audit
from playlake.reports import audience, charts, payouts, volumes
from playlake.reports import queries as reports
from playlake.sources import queries as sources
from playlake.streaming import hourly, ingest, spells, star, trending
from playlake.streaming import queries as streaming

_MODULES = (
    sources,
    model,
    quality,
    build_queries,
    table_queries,
    matching,
    reports,
    streaming,
    learning,
)

# All public functions of the query modules. Each takes a SparkSession and an archive path.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Reports that depend only on the curated tables. Each entry is a function followed by its input tables.
LAKE_REPORTS = {
    "plays_by_level": (volumes.by_level, SONGPLAYS),
    "plays_by_weekday_hour": (volumes.by_hour_of_week, SONGPLAYS),
    "plays_rollup": (volumes.rollup_by_month_and_level, SONGPLAYS),
    "plays_by_release_decade": (
        lambda songplays, songs: volumes.summarize_by_release_decade(
            coverage.count_plays_by_song(songplays), songs
        ),
        SONGPLAYS,
        SONGS,
    ),
    "location_top_titles": (charts.top_titles_by_location, SONGPLAYS, SONGS),
    "monthly_top_artists": (charts.top_artists_by_month, SONGPLAYS, ARTISTS),
    "weekly_song_chart": (charts.top_songs_by_week, SONGPLAYS),
    "artist_payout_shares": (payouts.payout_shares, SONGPLAYS),
    "active_users": (audience.activity, SONGPLAYS),
    "cohort_retention": (audience.retention, SONGPLAYS),
    "user_listening_profile": (audience.profiles, SONGPLAYS),
    "match_coverage": (
        lambda songplays: coverage.match_rate(coverage.count_plays_by_song(songplays)),
        SONGPLAYS,
    ),
    "songplays_control_totals": (star_audit.control_totals, SONGPLAYS),
    "related_artists": (affinity.closest_artists, SONGPLAYS),
    "approx_twin_listeners": (affinity.twin_listeners, SONGPLAYS),
}

# Streaming jobs, keyed by the table they maintain. Each takes an event stream and a lake.
STREAMS = {
    "events": ingest.ingest_events,
    "songplays": star.maintain_songplays,
    "users": star.maintain_users,
    "hourly_plays": hourly.count_hours,
    "untimely_plays": hourly.set_untimely_aside,
    "listening_spells": spells.maintain_spells,
    "trending_songs": trending.maintain_trending,
}
