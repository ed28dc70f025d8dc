"""Community detection by label propagation under the modularity objective (Barber and Clark, 2009)."""

from itertools import count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import explode_symmetric_pairs
from playlake.operators.joins import JoinHint, choose_join_hint, lookup
from playlake.sources.scratch import StagingArea, checkpoint

# Well above the floating-point error from summation order, so that noise never counts as an improvement.
_EPSILON = 1e-9


def detect_communities(input_edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign a community `label` to each `node` of the undirected `input_edges` (two node columns and a weight).

    Nodes move to the community where their edge weight most exceeds that expected from its size, which
    keeps high-degree nodes from collapsing the graph into one community. Only iterations that increase
    modularity are accepted, and the loop stops once the next could add no more than `tolerance`. With
    integer weights, the result does not depend on partitioning. `input_edges` is read twice.
    """
    stage = StagingArea(input_edges.sparkSession)
    symmetric_edges = input_edges.toDF("node", "neighbour", "weight").select(
        explode_symmetric_pairs("node", "neighbour"), "weight"
    )
    state = stage(
        symmetric_edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("label", F.col("node"))
    )
    summary = state.agg(
        F.count("*"), F.sum("strength"), F.max_by("node", F.octet_length("node"))
    )
    node_count, total_strength, longest_label = summary.first()
    if not node_count:
        return state.select("node", "label")

    # Choose the join hint for the worst case in any iteration: every node has the longest label.
    hint = choose_join_hint(state.withColumn("label", F.lit(longest_label)))
    edges = checkpoint(
        lookup(
            symmetric_edges, hint(state.select("node", "strength")), ["node"], "inner"
        )
    )
    # Updating all nodes at once would make labels oscillate. The fraction is halved after each rejected iteration.
    best_state = state
    best_modularity = -inf
    potential_gain = inf
    update_fraction = 0.8
    for iteration in count():
        candidate_state = stage(
            _compute_modularity_gains(edges, state, total_strength, hint)
        )
        modularity, move_score = (
            gain / total_strength
            for gain in candidate_state.agg(F.sum("stay"), F.sum("move")).first()
        )
        if modularity > best_modularity + _EPSILON:
            stage.release(best_state)
            best_state = candidate_state
            best_modularity = modularity
            potential_gain = 2 * (move_score - modularity)
        else:
            stage.release(candidate_state)
            update_fraction /= 2
        if update_fraction * potential_gain <= tolerance:
            return best_state.select("node", F.col("current").alias("label"))
        should_update = (
            F.pmod(F.xxhash64("node", F.lit(str(iteration))), F.lit(2**20))
            < update_fraction * 2**20
        )
        state = best_state.withColumn(
            "label", F.when(should_update, F.col("best")).otherwise(F.col("current"))
        )


def _compute_modularity_gains(
    edges: DataFrame, state: DataFrame, total_strength: float, hint: JoinHint
) -> DataFrame:
    """Return each node's `current` and `best` labels, with their modularity gains as `stay` and `move`.

    The best label is chosen from the node's own and its neighbours'. Up to a constant, the `stay` gains
    sum to the modularity times the total strength.
    """
    labels = state.select(F.col("node").alias("neighbour"), "label")
    neighbour_labels = (
        lookup(edges, hint(labels), ["neighbour"], "inner")
        .drop("neighbour")
        .withColumn("stays", F.lit(False))
    )
    current_labels = state.select(
        "node",
        "strength",
        "label",
        F.lit(0).alias("weight"),
        F.lit(True).alias("stays"),
    )
    label_weights = (
        neighbour_labels.unionByName(current_labels)
        .groupBy("node", "strength", "label")
        .agg(F.sum("weight").alias("weight"), F.bool_or("stays").alias("stays"))
    )
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    volume_without_node = F.col("volume") - F.when(
        F.col("stays"), F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") * (volume_without_node / total_strength)
    return (
        lookup(label_weights, hint(volumes), ["label"], "inner")
        .groupBy("node", "strength")
        .agg(
            F.max_by("label", "stays").alias("current"),
            F.max_by("label", F.struct(gain, "stays", "label")).alias("best"),
            F.max_by(gain, "stays").alias("stay"),
            F.max(gain).alias("move"),
        )
    )
