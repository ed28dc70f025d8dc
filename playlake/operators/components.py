"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import lookup
from playlake.sources.scratch import StagingArea


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the `lowest` node in its component, omitting self-mappings.

    Paths shrink geometrically, and an iteration never increases the edge count, regardless of node degree.
    """
    src, dst = input_edges.columns
    stage = StagingArea(input_edges.sparkSession)
    edges = input_edges.filter(F.col(src) != F.col(dst))
    edges = stage(
        edges.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage.replace(edges, _small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "lowest")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        nulls_match=True,
    )
    return edges_with_min.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    leaf = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = lookup(
        edges, _get_min_neighbours(edges), ["high"], nulls_match=True
    )
    return edges_with_min.select(leaf.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_status = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
