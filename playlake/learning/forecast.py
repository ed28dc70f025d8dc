"""Forecast a month of hourly play counts for capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.instants import DAY_MS, HOUR_MS, calendar_parts, period_start
from playlake.learning.holdout import Month, Prediction
from playlake.sources.scratch import checkpoint

# Exponential decay half-lives, in weeks. Volume tracks the most recent weeks; weekday and hourly seasonality
# changes slowly, so it uses a longer half-life.
VOLUME_HALF_LIFE = 1.5
SEASONALITY_HALF_LIFE = 8.0

_WEEK_MS = 7 * DAY_MS


def hourly_forecast(plays: DataFrame, month: Month) -> Prediction:
    """Forecast each hour of `month` as the weekly volume times its weekday share and hour-of-day share.

    All prior hours are used, with weights that decay by week, so outliers from incorrect clocks have little effect.
    Metrics are the RMSE of the forecast and of a baseline that always predicts the previous month's mean.
    """
    hourly_df = _hourly_counts(plays, month).withColumns(calendar_parts("hour_start"))
    age_weeks = F.when(
        month.follows("hour_start"),
        F.floor((month.start_ms - 1 - F.unix_millis("hour_start")) / _WEEK_MS),
    )

    # These windows process one row per calendar hour, regardless of the size of the event log.
    def decayed_sum(half_life: float, *partition_cols: str) -> Column:
        return F.sum(F.col("count") * F.pow(0.5, age_weeks / half_life)).over(
            Window.partitionBy(*partition_cols)
        )

    def seasonal_share(date_part: str) -> Column:
        return F.try_divide(
            decayed_sum(SEASONALITY_HALF_LIFE, date_part),
            decayed_sum(SEASONALITY_HALF_LIFE),
        )

    decay = 0.5 ** (1 / VOLUME_HALF_LIFE)
    global_window = Window.partitionBy()
    history_weeks = F.max(F.when(F.col("count") > 0, age_weeks)).over(global_window) + 1
    weekly_volume = (
        decayed_sum(VOLUME_HALF_LIFE) * (1 - decay) / (1 - F.pow(decay, history_weeks))
    )
    forecasts = {
        "forecast_plays": F.zeroifnull(
            weekly_volume * seasonal_share("weekday") * seasonal_share("hour")
        ),
        "baseline": F.avg(
            F.when(month.plus(-1).contains("hour_start"), F.col("count"))
        ).over(global_window),
    }
    scored_df = checkpoint(
        hourly_df.withColumns(forecasts).filter(month.contains("hour_start"))
    )
    rmse_row = scored_df.agg(
        *(F.sqrt(F.avg((F.col(name) - F.col("count")) ** 2)) for name in forecasts)
    ).first()
    return Prediction(
        scored_df.select("hour_start", "forecast_plays"),
        dict(zip(("rmse", "baseline_rmse"), rmse_row)),
    )


def _hourly_counts(plays: DataFrame, month: Month) -> DataFrame:
    """Count plays per hour through the end of `month`, zero-filling gaps in that month and the previous one."""
    play_hours_df = plays.filter(month.plus(1).follows("start_time")).select(
        period_start("start_time", HOUR_MS), F.lit(1)
    )
    calendar_df = plays.sparkSession.range(
        month.plus(-1).start_ms, month.end_ms, HOUR_MS, numPartitions=1
    )
    hours_df = play_hours_df.union(
        calendar_df.select(F.timestamp_millis("id"), F.lit(0))
    ).toDF("hour_start", "count")
    return hours_df.groupBy("hour_start").agg(F.sum("count").alias("count"))
