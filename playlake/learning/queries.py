"""Machine learning jobs that run on the archive in `data_dir`.

Prediction jobs write model and baseline holdout metrics under `report_root`; see `holdout.read_model_metrics`.
"""

from pyspark.sql import DataFrame, SparkSession

from playlake.learning import affinity, forecast, propensity, recommender, segments
from playlake.learning.holdout import Month
from playlake.model.plays import USER_ATTRIBUTES
from playlake.model.star import Star

DECEMBER_2026 = Month(2026, 12)


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by session co-occurrence, normalized for popularity."""
    return affinity.closest_artists(
        Star.from_archive(spark, data_dir).identified_plays()
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities."""
    return affinity.detect_artist_communities(
        Star.from_archive(spark, data_dir).identified_plays()
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return affinity.compute_song_pagerank(
        Star.from_archive(spark, data_dir).identified_plays()
    )


def approx_twin_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar song sets. The current implementation has no false negatives."""
    return affinity.twin_listeners(
        Star.from_archive(spark, data_dir).identified_plays()
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day they listen."""
    return segments.cluster_users_by_daypart(Star.from_archive(spark, data_dir).plays())


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    month: Month = DECEMBER_2026,
    report_root: str | None = None,
) -> DataFrame:
    """Recommend ten unplayed songs per user, based on all plays before `month`."""
    plays = Star.from_archive(spark, data_dir).identified_plays()
    return recommender.recommend(plays, month).reported(
        "recommend_songs", month, report_root
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    month: Month = DECEMBER_2026,
    training_months: int = propensity.TRAINING_MONTHS,
    report_root: str | None = None,
) -> DataFrame:
    """Predict each user's probability of having no plays in `month`.

    The classifier is trained on labels from the preceding `training_months`; its features cover the full history.
    """
    plays = Star.from_archive(spark, data_dir).plays()
    return propensity.churn(plays, month, training_months).reported(
        "predict_churn", month, report_root
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    month: Month = DECEMBER_2026,
    training_months: int = propensity.TRAINING_MONTHS,
    report_root: str | None = None,
) -> DataFrame:
    """Predict each free-tier user's probability of having a paid play in `month`.

    The classifier is trained on labels from the preceding `training_months`; its features cover the full history.
    """
    star = Star.from_archive(spark, data_dir)
    prediction = propensity.upgrade(
        star.plays(*USER_ATTRIBUTES), star.events, month, training_months
    )
    return prediction.reported("predict_upgrade", month, report_root)


def forecast_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    month: Month = DECEMBER_2026,
    report_root: str | None = None,
) -> DataFrame:
    """Forecast the play count for each hour of `month` from all prior hours."""
    plays = Star.from_archive(spark, data_dir).plays()
    return forecast.hourly_forecast(plays, month).reported(
        "forecast_hourly_plays", month, report_root
    )
