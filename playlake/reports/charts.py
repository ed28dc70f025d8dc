"""Top-N charts of titles, songs and artists. Ties are broken by ascending title or id for deterministic results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS, week_start
from playlake.functions.keys import all_not_null
from playlake.functions.text import lower_trim
from playlake.model.specs import SONGPLAYS, SONGS
from playlake.operators.joins import lookup
from playlake.operators.ranking import top_per_key
from playlake.sources.schemas import INT, LONG, TEXT, columns
from playlake.sources.scratch import checkpoint
from playlake.sources.sql_catalog import Database, TempViews

CHART_SIZE = 10

# Aggregate to one row per song before the join, so popular songs do not cause skew.
TOP_TITLES_OF_MONTH_SQL = """
    SELECT songs.title, sum(played.plays) AS plays
    FROM (
        SELECT song_id, count(*) AS plays
        FROM IDENTIFIER(:songplays)
        WHERE year = :year AND month = :month
        GROUP BY song_id
    ) AS played
    JOIN IDENTIFIER(:songs) AS songs USING (song_id)
    GROUP BY songs.title
    ORDER BY plays DESC, title NULLS LAST
    LIMIT :size
"""

TOP_TITLES_BY_MONTH_SQL = """
    WITH played AS (
        SELECT year, month, song_id, count(*) AS plays FROM IDENTIFIER(:songplays) GROUP BY year, month, song_id
    ), titles AS (
        SELECT played.year, played.month, songs.title, sum(played.plays) AS plays
        FROM played JOIN IDENTIFIER(:songs) AS songs USING (song_id)
        GROUP BY played.year, played.month, songs.title
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, title NULLS LAST) AS chart_rank
        FROM titles
    )
    SELECT year, month, chart_rank, title, plays FROM ranked WHERE chart_rank <= :size
"""
MONTHLY_TITLES_SCHEMA = columns(
    year=INT, month=INT, chart_rank=INT, title=TEXT, plays=LONG
)


def top_titles(
    database: Database | TempViews, year: int, month: int, size: int = CHART_SIZE
) -> DataFrame:
    """Return a month's most-played titles from a registered lake. Songs that share a title are counted together."""
    query_args = {
        **_get_qualified_table_names(database),
        "year": year,
        "month": month,
        "size": size,
    }
    return database.spark.sql(TOP_TITLES_OF_MONTH_SQL, args=query_args)


def top_titles_by_month(
    database: Database | TempViews, size: int = CHART_SIZE
) -> DataFrame:
    """Return the `top_titles` of every month in a registered lake, in a single scan of the fact table."""
    return database.spark.sql(
        TOP_TITLES_BY_MONTH_SQL,
        args={**_get_qualified_table_names(database), "size": size},
    )


def top_titles_by_location(
    songplays: DataFrame, songs: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most-played titles per listener location. Locations are lowercased and trimmed before grouping."""
    plays_with_location = songplays.withColumn(
        "location_key", lower_trim("location")
    ).filter(F.col("location_key") != "")
    song_counts = (
        plays_with_location.filter(all_not_null("song_id"))
        .groupBy("location_key", "song_id")
        .count()
    )
    title_counts = (
        lookup(song_counts, songs.select("song_id", "title"), ["song_id"], "inner")
        .groupBy("location_key", "title")
        .agg(F.sum("count").alias("plays"))
    )
    chart = top_per_key(
        title_counts,
        ["location_key"],
        [F.desc("plays"), F.asc_nulls_last("title")],
        size,
        "chart_rank",
    )
    return chart.select("location_key", "chart_rank", "title", "plays")


def top_artists_by_month(
    songplays: DataFrame, artists: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return each month's most-played artists, with their listener count and share of matched plays."""
    artist_counts = checkpoint(
        _count_plays_and_listeners(
            songplays.filter(all_not_null("artist_id", "start_time")),
            *MONTH_COLUMNS,
            "artist_id"
        )
    )
    chart = top_per_key(
        artist_counts, MONTH_COLUMNS, [F.desc("plays"), "artist_id"], size, "chart_rank"
    )
    monthly_totals = artist_counts.groupBy(*MONTH_COLUMNS).agg(
        F.sum("plays").alias("total")
    )
    enriched_chart = lookup(
        lookup(chart, monthly_totals, MONTH_COLUMNS),
        artists.select("artist_id", "name"),
        ["artist_id"],
    )
    share = (F.col("plays") / F.col("total")).alias("share")
    return enriched_chart.select(
        *MONTH_COLUMNS, "chart_rank", "artist_id", "name", "plays", "listeners", share
    )


def top_songs_by_week(songplays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return each week's top songs by listener count, with their previous rank and weeks on the chart.

    The previous week's rank can fall outside the top N. To avoid ranking a whole week in a single task,
    it is computed by counting the songs that outranked each of the few chart entries.
    """
    plays_with_week = songplays.filter(
        all_not_null("song_id", "start_time")
    ).withColumn("week_start", week_start("start_time"))
    sort_key = F.struct(-F.col("listeners"), -F.col("plays"), "song_id")
    song_counts = checkpoint(
        _count_plays_and_listeners(plays_with_week, "week_start", "song_id")
    ).withColumn("standing", sort_key)
    chart = top_per_key(song_counts, ["week_start"], ["standing"], size, "chart_rank")

    join_keys = ["week_start", "song_id"]
    previous_week = song_counts.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", "standing"
    )
    chart_songs_previous_week = lookup(
        previous_week, chart.select(*join_keys), join_keys, "semi"
    )
    previous_ranks = (
        lookup(
            previous_week.select("week_start", F.col("standing").alias("rival")),
            chart_songs_previous_week,
            ["week_start"],
            "inner",
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    weeks_on_chart = F.row_number().over(
        Window.partitionBy("song_id").orderBy("week_start")
    )
    return lookup(chart, previous_ranks, join_keys).select(
        "week_start",
        "chart_rank",
        "song_id",
        "listeners",
        "plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def _count_plays_and_listeners(songplays: DataFrame, *keys: str) -> DataFrame:
    return songplays.groupBy(*keys).agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def _get_qualified_table_names(database: Database | TempViews) -> dict[str, str]:
    return {spec.name: database.qualified(spec.name) for spec in (SONGPLAYS, SONGS)}
