"""Churn and upgrade propensity models.

User features are computed as of the start of a month, and labels come from activity during that month. A
logistic regression is trained on the `training_months` before the target month. That parameter limits the
number of training examples per user; features always cover the user's full history. The target month's
labels are used only for evaluation.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import DAY_MS, MONTH_COLUMNS, utc_date
from playlake.functions.keys import all_not_null
from playlake.learning.holdout import Month, Prediction
from playlake.model.plays import (
    is_well_formed,
    get_latest_user_rows,
    select_user_rows,
    with_identity_columns,
)
from playlake.reports.audience import filter_attributable_plays
from playlake.reports.subscriptions import OFFER_PAGE
from playlake.sources.scratch import checkpoint

TRAINING_MONTHS = 6
RECENT_DAYS = 30


def churn(
    plays: DataFrame, month: Month, training_months: int = TRAINING_MONTHS
) -> Prediction:
    """Predict the probability of no plays in `month` for every user who played before it."""
    snapshots_df = _build_user_snapshots(
        _aggregate_daily_activity(plays),
        month,
        training_months,
        (~F.bool_or(_in_target_month())).alias("label"),
    )
    prediction = _predict(
        snapshots_df, month, _engagement_features(), baseline=_days_idle()
    )
    result_df = prediction.rows.select(
        "user_id",
        "past_plays",
        F.timestamp_millis("last_ts").alias("last_played"),
        F.col("probability").alias("churn_probability"),
    )
    return Prediction(result_df, prediction.quality)


def upgrade(
    plays: DataFrame,
    events: DataFrame,
    month: Month,
    training_months: int = TRAINING_MONTHS,
) -> Prediction:
    """Predict the probability of a paid play in `month` for every user whose last prior play was on the free tier."""
    daily_df = _aggregate_daily_activity(
        plays, F.bool_or(F.col("level") == "paid").alias("paid")
    )
    month_end_levels_df = get_latest_user_rows(
        select_user_rows(filter_attributable_plays(plays), *MONTH_COLUMNS),
        *MONTH_COLUMNS,
    )
    offer_views_df = filter_attributable_plays(
        with_identity_columns(
            events.filter(is_well_formed() & (F.col("page") == OFFER_PAGE))
        )
    )
    activity_df = daily_df.unionByName(
        month_end_levels_df.select(
            "user_id", "ts", F.struct("ts", "level").alias("closing")
        ),
        allowMissingColumns=True,
    ).unionByName(
        offer_views_df.select("user_id", "ts", F.lit(True).alias("offer")).distinct(),
        allowMissingColumns=True,
    )

    snapshots_df = _build_user_snapshots(
        activity_df,
        month,
        training_months,
        (F.count_if(_in_target_month() & F.col("paid")) > 0).alias("label"),
        F.max(_value_before_cutoff("closing"))["level"].alias("level"),
        F.count(_value_before_cutoff("offer")).alias("offer_views"),
        F.count(_value_in_recent_window("offer")).alias("recent_offer_views"),
    ).filter(F.col("level") == "free")
    views = F.col("offer_views")
    offer_features = [
        F.log1p(views),
        F.log1p("recent_offer_views"),
        F.log((views + 0.5) / (F.col("past_plays") + 50)),
    ]
    prediction = _predict(
        snapshots_df, month, [*offer_features, *_engagement_features()], baseline=views
    )
    result_df = prediction.rows.select(
        "user_id", "offer_views", F.col("probability").alias("upgrade_probability")
    )
    return Prediction(result_df, prediction.quality)


def _aggregate_daily_activity(plays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per user and day, with the play count (`plays`) and latest timestamp (`ts`)."""
    by_user_day = filter_attributable_plays(plays).groupBy(
        "user_id", utc_date("start_time").alias("day")
    )
    return by_user_day.agg(
        F.count("*").alias("plays"), F.max("ts").alias("ts"), *extra_aggs
    )


def _value_before_cutoff(col_name: str) -> Column:
    return F.when(F.col("ts") < F.col("cutoff"), F.col(col_name))


def _value_in_recent_window(col_name: str) -> Column:
    return F.when(
        F.col("ts") >= F.col("cutoff") - RECENT_DAYS * DAY_MS,
        _value_before_cutoff(col_name),
    )


def _in_target_month() -> Column:
    return (F.col("ts") >= F.col("cutoff")) & (F.col("ts") < F.col("month_end"))


def _build_user_snapshots(
    activity_df: DataFrame, month: Month, training_months: int, *extra_aggs: Column
) -> DataFrame:
    """Build one row per user and `cutoff` for `month` and the training months, requiring a play before the cutoff."""
    months = [month.plus(-offset) for offset in range(training_months + 1)]
    bounds = [
        F.struct(F.lit(m.start_ms).alias("cutoff"), F.lit(m.end_ms).alias("month_end"))
        for m in months
    ]
    play_ts = F.when(all_not_null("plays"), _value_before_cutoff("ts"))
    return (
        activity_df.select("*", F.inline(F.array(*bounds)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.sum(_value_before_cutoff("plays")).alias("past_plays"),
            F.count(_value_before_cutoff("plays")).alias("active_days"),
            F.count(_value_in_recent_window("plays")).alias("recent_days"),
            F.min(play_ts).alias("first_ts"),
            F.max(play_ts).alias("last_ts"),
            *extra_aggs,
        )
        .filter(all_not_null("past_plays"))
    )


def _days_idle() -> Column:
    return (F.col("cutoff") - F.col("last_ts")) / DAY_MS


def _engagement_features() -> list[Column]:
    """Return log-scaled features: days inactive, visit frequency, expected visits missed and recent active days."""
    visits_per_day = F.col("active_days") / (
        (F.col("last_ts") - F.col("first_ts")) / DAY_MS + RECENT_DAYS
    )
    missed_visits = visits_per_day * _days_idle()
    return [
        F.log1p(_days_idle()),
        F.log(visits_per_day),
        F.log1p(missed_visits),
        F.log1p("recent_days"),
    ]


def _predict(
    snapshots_df: DataFrame, month: Month, features: list[Column], baseline: Column
) -> Prediction:
    """Score the snapshots for `month` with a `probability`, and compute the AUC of the model and of `baseline`."""
    examples_df = checkpoint(
        snapshots_df.withColumn("label", F.col("label").cast("double"))
    )
    is_holdout = F.col("cutoff") == month.start_ms
    probability = _fit(examples_df.filter(~is_holdout), features)
    scored_df = examples_df.filter(is_holdout).withColumns(
        {"probability": probability, "baseline": baseline.cast("double")}
    )

    mean_probability, positive_rate = scored_df.agg(
        F.avg("probability"), F.avg("label")
    ).first()
    metrics = {"mean_probability": mean_probability, "true_share": positive_rate}
    has_both_classes = 0 < (positive_rate or 0) < 1
    for name, score_col in {"auc": "probability", "baseline_auc": "baseline"}.items():
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        metrics[name] = evaluator.evaluate(scored_df) if has_both_classes else None
    return Prediction(scored_df, metrics)


def _fit(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate with fewer than two classes."""
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    vectors_df = train_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1 / num_examples).fit(vectors_df)
    margin = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-margin))
