"""Reports on transitions between the free and paid subscription levels."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.instants import HOUR_MS, MONTH_COLUMNS, month_parts
from playlake.model.plays import is_play_page, is_well_formed, with_identity_columns
from playlake.model.specs import PLAY_KEY
from playlake.operators.joins import lookup
from playlake.operators.timeline import Timeline, max_before, sum_before, sum_overall
from playlake.reports.audience import filter_attributable_plays
from playlake.sources.scratch import checkpoint, stage

OFFER_PAGE = "Upgrade"
CONFIRMATION_PAGE = "ConfirmUpgrade"


def build_level_periods(plays: DataFrame) -> DataFrame:
    """Collapse each user's consecutive plays at the same level into contiguous SCD Type 2 periods, versioned from 1."""
    timeline = Timeline(["user_id"], ["ts", "earlier_plays"])
    period_starts = checkpoint(_find_period_starts(plays))
    versioned_periods = timeline.with_running(
        period_starts, earlier_periods=sum_before(F.lit(1))
    )
    return timeline.with_next(versioned_periods, "ts", "earlier_plays").select(
        "user_id",
        (F.col("earlier_periods") + 1).cast("int").alias("version"),
        "level",
        F.timestamp_millis("ts").alias("valid_from"),
        F.timestamp_millis("next.ts").alias("valid_to"),
        (F.coalesce("next.earlier_plays", "all_plays") - F.col("earlier_plays")).alias(
            "plays"
        ),
    )


def count_level_changes(plays: DataFrame) -> DataFrame:
    """Count new users, upgrades and downgrades per month, and paying users at month end."""
    is_first_play = F.col("earlier_plays") == 0
    is_paid = F.col("level") == "paid"
    monthly_changes = (
        _find_period_starts(plays)
        .withColumns(month_parts(F.timestamp_millis("ts")))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count_if(is_first_play & ~is_paid).alias("new_free"),
            F.count_if(is_first_play & is_paid).alias("new_paid"),
            F.count_if(~is_first_play & is_paid).alias("upgrades"),
            F.count_if(~is_first_play & ~is_paid).alias("downgrades"),
        )
    )
    net_paid_change = F.col("new_paid") + F.col("upgrades") - F.col("downgrades")
    # An unpartitioned window is safe here because there is only one row per month.
    return monthly_changes.withColumn(
        "paying_users", F.sum(net_paid_change).over(Window.orderBy(*MONTH_COLUMNS))
    )


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each funnel step in order: free play, offer, confirmation, paid play.

    Users are grouped by the month of their first free play. `mean_hours` is the average time to complete the funnel.
    """
    user_events = filter_attributable_plays(
        with_identity_columns(events.filter(is_well_formed()))
    )
    step_conditions = {
        "played_free": _is_play_at_level("free"),
        "saw_offer": F.col("page") == OFFER_PAGE,
        "confirmed": F.col("page") == CONFIRMATION_PAGE,
        "played_paid": _is_play_at_level("paid"),
    }
    first_step, *remaining_steps = step_conditions
    step = F.col("step")
    # Deduplicate before joining. Of each user's free plays, keep only the first.
    step_events = stage(
        user_events.withColumn(
            "step",
            F.coalesce(
                *(
                    F.when(condition, name)
                    for name, condition in step_conditions.items()
                )
            ),
        )
        .filter(step.isNotNull())
        .groupBy("user_id", step, F.when(step != first_step, F.col("ts")))
        .agg(F.min("ts").alias("ts"))
        .select("user_id", step, "ts")
    )
    users_by_step = [
        step_events.filter(step == first_step).selectExpr(
            "user_id", "ts AS entered", "ts AS at"
        )
    ]
    for name in remaining_steps:
        subsequent_events = lookup(
            step_events.filter(step == name), users_by_step[-1], ["user_id"], "inner"
        ).filter(F.col("ts") > F.col("at"))
        users_by_step.append(
            subsequent_events.groupBy("user_id", "entered").agg(F.min("ts").alias("at"))
        )

    step_dfs = [
        df.withColumn("step", F.lit(name))
        for name, df in zip(step_conditions, users_by_step)
    ]
    hours_to_convert = F.when(
        F.col("step") == "played_paid", (F.col("at") - F.col("entered")) / HOUR_MS
    )
    return (
        reduce(DataFrame.unionByName, step_dfs)
        .withColumns(month_parts(F.timestamp_millis("entered")))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("step") == name).alias(name)
                for name in step_conditions
            ),
            F.avg(hours_to_convert).alias("mean_hours")
        )
    )


def _is_play_at_level(level: str) -> Column:
    return is_play_page() & (F.col("level") == level)


def _find_period_starts(plays: DataFrame) -> DataFrame:
    """Return each user's first play and every play that changes their level. Unknown levels are ignored."""
    valid_plays = (
        filter_attributable_plays(plays)
        .filter(F.col("level").isin("free", "paid"))
        .select("user_id", *PLAY_KEY, "level")
    )
    play_history = Timeline(["user_id"], PLAY_KEY).with_running(
        valid_plays,
        previous=max_before(F.struct(*PLAY_KEY, "level")),
        earlier_plays=sum_before(F.lit(1)),
        all_plays=sum_overall(F.lit(1)),
    )
    period_starts = play_history.filter(
        ~F.col("level").eqNullSafe(F.col("previous.level"))
    )
    return period_starts.select("user_id", "ts", "level", "earlier_plays", "all_plays")
