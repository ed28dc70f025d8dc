"""Queries that build the star schema tables from the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null
from playlake.model.plays import deduplicate_plays, build_time_dimension
from playlake.model.star import Star
from playlake.sources.archive import read_archive
from playlake.sources.schemas import EVENT_SCHEMA


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per song id."""
    return Star.from_archive(spark, data_dir).songs


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per artist id, preferring records with a location."""
    return Star.from_archive(spark, data_dir).artists


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's name, gender and level as of their latest play."""
    return Star.from_archive(spark, data_dir).users


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar fields for each distinct play timestamp."""
    return Star.from_archive(spark, data_dir).time


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated plays with all event fields, a numeric user id and a timestamp."""
    return deduplicate_plays(read_archive(spark, data_dir, "log_events")).select(
        *EVENT_SCHEMA.names, "user_id", "start_time"
    )


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table that maps title, artist name and duration to catalog ids."""
    return Star.from_archive(spark, data_dir).tracks


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplay fact table."""
    return Star.from_archive(spark, data_dir).songplays


def first_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest row of the time dimension without building the full table."""
    earliest = Star.from_archive(spark, data_dir).deliveries.agg(
        F.min("start_time").alias("start_time")
    )
    return build_time_dimension(earliest.filter(all_not_null("start_time")))
