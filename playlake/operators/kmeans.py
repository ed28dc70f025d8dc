"""k-means with explicit initial centroids, which Spark ML's estimator does not accept."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = Sequence[float]


def find_nearest_centroid(
    features: Sequence[str], centroids: Sequence[Point]
) -> Column:
    """Return the index of the centroid closest to each row's `features`, breaking ties by lowest index."""
    # Squared distances, omitting the row's squared norm because it is the same for every centroid.
    distances = F.array(
        *(
            sum(
                value * (value - 2 * F.col(name))
                for name, value in zip(features, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def refine_centroids(
    points: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Point],
    tolerance: float = 0.001,
) -> list[Point]:
    """Run Lloyd's algorithm until the relative decrease in the sum of squared distances is at most `tolerance`."""
    aggregations = F.count("*") * sum(map(F.var_pop, features)), *map(F.avg, features)
    cost = inf
    while True:
        clusters = (
            points.groupBy(find_nearest_centroid(features, centroids))
            .agg(*aggregations)
            .collect()
        )
        means = {index: mean for index, _, *mean in clusters}
        centroids = [
            means.get(index, centroid) for index, centroid in enumerate(centroids)
        ]
        previous_cost = cost
        cost = sum(cluster_cost for _, cluster_cost, *_ in clusters)
        if previous_cost - cost <= tolerance * cost:
            return centroids
