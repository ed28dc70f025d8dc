"""Play volume by subscription level, hour of the week, month and release decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import calendar_parts
from playlake.functions.keys import all_not_null
from playlake.operators.joins import lookup

# Rollup grains from finest to coarsest, indexed by the number of rolled-up grouping columns.
_GRAINS = ["level", "month", "year", "all"]


def by_level(songplays: DataFrame) -> DataFrame:
    """Count plays by subscription level at play time, excluding plays with a null level."""
    return (
        songplays.filter(all_not_null("level"))
        .groupBy("level")
        .agg(F.count("*").alias("plays"))
    )


def by_hour_of_week(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners for each of the week's 168 UTC hours, including hours with no plays."""
    group_keys = ["weekday", "hour"]
    hourly_counts = (
        songplays.filter(all_not_null("start_time"))
        .withColumns(calendar_parts("start_time"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "free").alias("free_plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    hour_spine = songplays.sparkSession.range(7, numPartitions=1).select(
        F.col("id").cast("int").alias("weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )
    return lookup(hour_spine, hourly_counts, group_keys).fillna(0)


def rollup_by_month_and_level(songplays: DataFrame) -> DataFrame:
    """Count plays, matched plays and listeners by month and level, with monthly, yearly and grand totals.

    `grain` distinguishes total rows from groups whose year, month or level is null in the data.
    """
    rollup_columns = ["year", "month", "level"]
    # Pre-aggregate per listener so the rollup does not expand every play into four rows.
    user_counts = songplays.groupBy(*rollup_columns, "user_id").agg(
        F.count("*").alias("plays"), F.count("song_id").alias("matched_plays")
    )
    # A rollup of empty input returns no rows, so add a zero-count row to guarantee a grand total.
    zero_count_row = songplays.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS plays", "id AS matched_plays"
    )
    return (
        user_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            F.get(F.lit(_GRAINS), F.bit_count(F.grouping_id())).alias("grain"),
            F.sum("plays").alias("plays"),
            F.sum("matched_plays").alias("matched_plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .filter((F.col("plays") > 0) | (F.col("grain") == _GRAINS[-1]))
        .select("grain", *rollup_columns, "plays", "matched_plays", "listeners")
    )


def summarize_by_release_decade(play_counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Summarize songs, played songs, plays and seconds played (based on catalog duration) per release decade.

    `play_counts` must have a `song_id` column and a `plays` count column.
    """
    song_counts = play_counts.groupBy("song_id").agg(F.sum("plays").alias("plays"))
    decade = F.col("year") - F.pmod("year", F.lit(10))
    return (
        lookup(songs, song_counts, ["song_id"])
        .groupBy(decade.alias("decade"))
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.zeroifnull(F.sum("plays")).alias("plays"),
            F.zeroifnull(F.sum(F.col("plays") * F.col("duration"))).alias("seconds"),
        )
    )
