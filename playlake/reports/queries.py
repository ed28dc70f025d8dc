"""Report queries for the archive in `data_dir`.

Each query requests only the play columns it needs from the star schema. Reports that are unaffected by
duplicates read the raw deliveries and skip the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.functions.instants import MONTH_COLUMNS
from playlake.model.specs import SONGPLAYS, SONGS
from playlake.model.star import Star
from playlake.parallel import run_concurrently
from playlake.plans.lake import Lake
from playlake.reports import (
    audience,
    charts,
    clients,
    payouts,
    reach,
    subscriptions,
    volumes,
    wide,
)
from playlake.sources.archive import read_archive
from playlake.sources.files import make_unique_name
from playlake.sources.tables import create_scratch_table


def top_titles_in_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 9
) -> DataFrame:
    """Write and register the songplays and songs tables, then query a month's ten most-played titles with SQL."""
    star = Star.from_archive(spark, data_dir)
    lake = Lake.in_scratch(spark)
    run_concurrently(
        spark,
        lambda: lake.table(SONGS).overwrite(star.songs),
        lambda: lake.table(SONGPLAYS).overwrite(star.songplays),
    )
    return charts.top_titles(
        lake.register(make_unique_name("lake"), (SONGS, SONGPLAYS)), year, month
    )


def location_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-played titles per listener location."""
    star = Star.from_archive(spark, data_dir)
    return charts.top_titles_by_location(star.identified_plays("location"), star.songs)


def monthly_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-played artists per month."""
    star = Star.from_archive(spark, data_dir)
    return charts.top_artists_by_month(star.identified_plays(), star.artists)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten songs by listener count."""
    return charts.top_songs_by_week(
        Star.from_archive(spark, data_dir).identified_plays()
    )


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by subscription level at play time."""
    return volumes.by_level(Star.from_archive(spark, data_dir).plays("level"))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and UTC hour."""
    return volumes.by_hour_of_week(Star.from_archive(spark, data_dir).plays("level"))


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, matched plays and listeners by month and level, with rollup totals."""
    return volumes.rollup_by_month_and_level(
        Star.from_archive(spark, data_dir).identified_plays("level")
    )


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalog size and play volume by release decade."""
    star = Star.from_archive(spark, data_dir)
    return volumes.summarize_by_release_decade(star.demand(), star.songs)


def plays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized plays table partitioned by month, and read it back."""
    return (
        create_scratch_table(
            wide.WIDE_PLAYS, wide.build_wide_plays(Star.from_archive(spark, data_dir))
        )
        .read()
        .drop(*MONTH_COLUMNS)
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of paid plays under the pro-rata and user-centric models."""
    return payouts.payout_shares(
        Star.from_archive(spark, data_dir).identified_plays("level")
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly listener sketches per artist, and estimate monthly and all-time distinct listeners from them."""
    sketches = reach.build_monthly_sketches(
        Star.from_archive(spark, data_dir).identified_plays()
    )
    return reach.estimate_listeners(
        create_scratch_table(reach.ARTIST_SKETCHES, sketches).read()
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users."""
    return audience.activity(Star.from_archive(spark, data_dir).deliveries)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners that returns in later weeks."""
    return audience.retention(Star.from_archive(spark, data_dir).deliveries)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of listening metrics per user."""
    return audience.profiles(
        Star.from_archive(spark, data_dir).identified_plays("level")
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as SCD Type 2 validity periods."""
    return subscriptions.build_level_periods(
        Star.from_archive(spark, data_dir).plays("level")
    )


def monthly_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users, upgrades, downgrades and paying users per month."""
    return subscriptions.count_level_changes(
        Star.from_archive(spark, data_dir).plays("level")
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each step of the free-to-paid conversion funnel."""
    return subscriptions.build_upgrade_funnel(
        read_archive(spark, data_dir, "log_events")
    )


def client_usage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and failed requests per app, version, device and operating system."""
    return clients.summarize_usage_and_errors(
        read_archive(spark, data_dir, "log_events")
    )
