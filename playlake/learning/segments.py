"""Cluster users by the time of day they listen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import utc_hour
from playlake.operators.kmeans import find_nearest_centroid, refine_centroids
from playlake.reports.audience import filter_attributable_plays
from playlake.sources.scratch import checkpoint

# One column per six-hour daypart, in UTC.
DAYPART_SHARE_COLUMNS = (
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
)


def cluster_users_by_daypart(plays: DataFrame) -> DataFrame:
    """Return each user's share of plays per daypart and their k-means `segment` (0 to 3).

    Centroids are initialized to the four one-hot vectors, so the result is never worse than grouping by the
    largest share, and segment ids keep their meaning across runs.
    """
    daypart = F.floor(utc_hour("start_time") / 6)
    shares = [
        (F.count_if(daypart == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAYPART_SHARE_COLUMNS)
    ]
    features_df = checkpoint(
        filter_attributable_plays(plays).groupBy("user_id").agg(*shares)
    )
    initial_centroids = [
        [float(name == axis) for name in DAYPART_SHARE_COLUMNS]
        for axis in DAYPART_SHARE_COLUMNS
    ]
    return features_df.withColumn(
        "segment",
        find_nearest_centroid(
            DAYPART_SHARE_COLUMNS,
            refine_centroids(features_df, DAYPART_SHARE_COLUMNS, initial_centroids),
        ),
    )
