"""Audience reports: active users, cohort retention and listener profiles.

Plays are aggregated to one row per user and day or week before any window function, so per-user window
partitions are bounded by the number of calendar days, even for the most active accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.instants import utc_date, week_start
from playlake.functions.keys import all_not_null
from playlake.operators.ranking import first_per_key
from playlake.sources.scratch import checkpoint

# Trailing window length in days for each active user metric, including the reporting date.
_ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def filter_attributable_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a non-null `user_id` and `start_time`."""
    return plays.filter(all_not_null("user_id", "start_time"))


def activity(plays: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day with a play.

    Each active day covers the dates until the user's next active day, so a user is counted once per date
    without a distinct count per window. Active days are aggregated before being exploded over those dates.
    """
    max_window_days = max(_ACTIVE_USER_WINDOW_DAYS.values())
    user_days = (
        filter_attributable_plays(plays)
        .select("user_id", utc_date("start_time").alias("day"))
        .distinct()
    )
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    interval_counts = (
        user_days.withColumn("stands", F.least(days_to_next, F.lit(max_window_days)))
        .groupBy("day", "stands")
        .count()
    )
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("play_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
                for name, days in _ACTIVE_USER_WINDOW_DAYS.items()
            )
        )
        .filter(all_not_null("daily_users"))
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week of their first play."""
    return (
        filter_attributable_plays(plays)
        .select("user_id", week_start("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def profiles(songplays: DataFrame) -> DataFrame:
    """Summarize each listener's play volume, active days, longest daily streak, paid share and top artist."""
    plays = checkpoint(
        filter_attributable_plays(songplays).select(
            "user_id",
            "session_id",
            "artist_id",
            "start_time",
            (F.col("level") == "paid").alias("paid"),
        )
    )
    session_counts = plays.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    user_artist_counts = (
        plays.filter(all_not_null("artist_id")).groupBy("user_id", "artist_id").count()
    )
    top_artists = first_per_key(
        user_artist_counts, ["user_id"], [F.desc("count"), "artist_id"]
    )
    return (
        _summarize_user_activity(plays)
        .join(session_counts, "user_id")
        .join(top_artists, "user_id", "left")
        .select(
            "user_id",
            "plays",
            "sessions",
            "active_days",
            "longest_streak",
            "last_played",
            "paid_share",
            F.col("artist_id").alias("top_artist_id"),
        )
    )


def _summarize_user_activity(plays: DataFrame) -> DataFrame:
    daily_activity = plays.groupBy("user_id", utc_date("start_time").alias("day")).agg(
        F.count("*").alias("plays"),
        F.count_if("paid").alias("paid"),
        F.max("start_time").alias("last_played"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive_day = F.datediff("day", F.lag("day").over(user_window)).eqNullSafe(1)
    streak_start = F.max(F.when(~is_consecutive_day, F.col("day"))).over(user_window)
    return (
        daily_activity.withColumn("streak", F.datediff("day", streak_start) + 1)
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.max("last_played").alias("last_played"),
            (F.sum("paid") / F.sum("plays")).alias("paid_share"),
        )
    )
