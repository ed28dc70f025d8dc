"""PageRank with a guaranteed relative error bound for every node."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_not_null
from playlake.operators.joins import lookup
from playlake.sources.scratch import StagingArea, stage, staging

_ITERATIONS_PER_CHECK = 4

# Outgoing edges are salted into buckets of about this size to spread high-degree nodes across tasks.
_MOVES_PER_SHARE = 20_000
_EDGES_PER_TASK = 2_000_000


def pagerank(
    moves: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in `moves`, an edge list of (source, target, probability).

    The random walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it
    teleports to a random node.

    Up to normalization, the scores solve `score = jump + damping * inflow` for any constant teleport
    term `jump`. An estimate is the exact solution for teleport terms offset by its last change. Once
    those agree within `tolerance` across nodes, every score is within `tolerance` of its true value.

    Edges are partitioned once and never reshuffled. Each iteration shuffles the scores, keyed by numeric
    ID instead of name; broadcasting would send every score through the driver on every iteration.
    """
    with staging(moves.sparkSession) as staging_area:
        moves = staging_area(moves.toDF("source", "target", "probability"))
        endpoints = moves.select(
            F.posexplode(F.array("target", "source")).alias("exits", "name")
        )
        nodes = endpoints.groupBy("name").agg(
            F.ceil(F.sum("exits") / _MOVES_PER_SHARE).alias("shares")
        )
        nodes = staging_area(nodes.withColumn("node", F.monotonically_increasing_id()))
        partitioned_edges = _partition_edges(moves, nodes).persist()
        try:
            # Materialize the cache first, since joins only reuse its partitioning once it is populated.
            partitioned_edges.count()
            scores = _iterate_until_converged(
                partitioned_edges, nodes.drop("name"), damping, tolerance, staging_area
            )
            return stage(
                lookup(nodes, scores, ["node"], "inner").select(
                    F.col("name").alias("node"), "score"
                )
            )
        finally:
            partitioned_edges.unpersist()


def _partition_edges(moves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to numeric node IDs and partition them by source (`node`) and salt bucket (`share`)."""
    sources = nodes.withColumnRenamed("name", "source")
    targets = nodes.select(F.col("name").alias("target"), F.col("node").alias("to"))
    salt = F.pmod(F.xxhash64("target"), F.col("shares")).alias("share")
    out_edges = lookup(moves, sources, ["source"], "inner", nulls_match=True)
    out_edges = out_edges.select("node", salt, "target", "probability")
    indexed_edges = lookup(
        out_edges, targets, ["target"], "inner", nulls_match=True
    ).drop("target")
    # Zero-probability self-loops carry every node and its previous score through each iteration.
    self_loops = nodes.drop("name").withColumns(
        {"share": F.lit(0), "to": F.col("node"), "probability": F.lit(0.0)}
    )
    num_edges = moves.count()
    parallelism = moves.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, ceil(num_edges / _MOVES_PER_SHARE)),
        ceil(num_edges / _EDGES_PER_TASK),
    )
    return indexed_edges.unionByName(self_loops, allowMissingColumns=True).repartition(
        num_partitions, "node", "share"
    )


def _iterate_until_converged(
    moves: DataFrame,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
    staging_area: StagingArea,
) -> DataFrame:
    scores = nodes.withColumns({"score": F.lit(1.0), "change": F.lit(0.0)})
    jump = 0.0
    while True:
        total_score, next_jump, min_change, max_change = scores.agg(
            F.sum("score"),
            # Teleport exactly the mass an iteration loses, to avoid waiting for the total to converge.
            F.avg(F.col("score") * (1 - damping * F.sign("shares"))),
            F.min("change"),
            F.max("change"),
        ).first()
        if total_score is None or jump - min_change < (jump - max_change) * (
            1 + tolerance
        ):
            return scores.select(
                "node", (F.col("score") / F.lit(total_score)).alias("score")
            )
        jump, previous_scores = next_jump, scores
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = _step(moves, scores, jump, damping)
        scores = staging_area.replace(previous_scores, scores)


def _step(
    moves: DataFrame, scores: DataFrame, jump: float, damping: float
) -> DataFrame:
    score = jump + damping * F.sum(F.col("score") * F.col("probability"))
    previous_score = F.max(F.when(all_not_null("shares"), F.col("score")))
    salt = F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("shares") - 1, F.lit(0)))
    ).alias("share")
    return (
        moves.join(
            scores.select("node", "score", salt).hint("shuffle_hash"), ["node", "share"]
        )
        .groupBy(F.col("to").alias("node"))
        .agg(
            F.max("shares").alias("shares"),
            score.alias("score"),
            (score - previous_score).alias("change"),
        )
    )
