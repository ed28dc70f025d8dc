"""Pro-rata and user-centric allocation of monthly subscription revenue to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null
from playlake.operators.joins import lookup
from playlake.sources.scratch import checkpoint


def payout_shares(songplays: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays.

    `pooled_share` (pro-rata) weights all plays equally. `listener_share` (user-centric) splits one unit per
    listener across the artists they played, so heavy users and streaming farm accounts get no extra weight.
    """
    paid_plays = songplays.filter(
        (F.col("level") == "paid") & all_not_null("artist_id", "user_id", "start_time")
    )
    user_artist_counts = checkpoint(
        paid_plays.groupBy(*MONTH_COLUMNS, "user_id", "artist_id").count()
    )
    user_totals = user_artist_counts.groupBy(*MONTH_COLUMNS, "user_id").agg(
        F.sum("count").alias("own_plays")
    )
    monthly_totals = user_totals.groupBy(*MONTH_COLUMNS).agg(
        F.sum("own_plays").alias("all_plays"), F.count("*").alias("all_units")
    )
    artist_totals = (
        lookup(
            user_artist_counts,
            user_totals,
            [*MONTH_COLUMNS, "user_id"],
            nulls_match=True,
        )
        .groupBy(*MONTH_COLUMNS, "artist_id")
        .agg(
            F.sum("count").alias("plays"),
            F.sum(F.col("count") / F.col("own_plays")).alias("units"),
        )
    )
    return lookup(
        artist_totals, monthly_totals, MONTH_COLUMNS, nulls_match=True
    ).select(
        *MONTH_COLUMNS,
        "artist_id",
        "plays",
        (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("units") / F.col("all_units")).alias("listener_share"),
    )
