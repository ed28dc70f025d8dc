"""All-pairs Jaccard similarity join that skips sets sharing only popular elements.

With every set sorted rarest element first, two similar sets must share several elements in their
prefixes (the prefix and position filters of Xiao et al., 2008, and Wang et al., 2012). Only the prefixes
are joined, so popular elements generate no candidates and no qualifying pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import lookup, tiled_join
from playlake.operators.ranking import add_global_row_number
from playlake.operators.timeline import Timeline, sum_before
from playlake.sources.scratch import stage

# Number of prefix elements two sets must share before their full overlap is computed.
_MIN_PREFIX_OVERLAP = 3
_ELEMENTS_PER_SLICE = 1_000_000


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    Takes (owner, element) rows and returns owners `first` < `second` with their `shared` count and
    `similarity`. Owners with fewer than `min_size` elements are excluded. Identical sets are
    deduplicated by a 128-bit fingerprint before comparison.
    """
    members = stage(memberships.toDF("owner", "element").distinct())
    owners = stage(_assign_representatives(members, min_size))
    representatives = owners.filter(F.col("owner") == F.col("delegate")).select(
        "owner", "size"
    )
    ranked_elements = stage(
        _rank_elements_by_rarity(lookup(members, representatives, ["owner"], "inner"))
    )

    similar_pairs = _compute_overlaps(
        _find_candidate_pairs(ranked_elements, threshold), ranked_elements
    ).filter(F.col("similarity") >= threshold)
    duplicates = owners.filter(F.col("owner") != F.col("delegate"))
    identical_pairs = duplicates.selectExpr(
        "delegate AS a", "delegate AS b", "size AS shared", "1D AS similarity"
    ).distinct()
    return _expand_to_owner_pairs(
        stage(similar_pairs.unionByName(identical_pairs)), owners
    )


def _assign_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size` and representative (`delegate`), the lowest owner with an identical set."""
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in (1, 2))
    )
    sets = members.groupBy("owner").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    sets = sets.filter(F.col("size") >= min_size)
    set_key = ["size", "fingerprint"]
    representatives = sets.groupBy(*set_key).agg(F.min("owner").alias("delegate"))
    return lookup(sets, representatives, set_key, nulls_match=True).drop("fingerprint")


def _rank_elements_by_rarity(members: DataFrame) -> DataFrame:
    """Replace each element with its `rarity` rank and count the elements `after` it in its set."""
    ranks = add_global_row_number(
        members.groupBy("element").count(), ["count", "element"], "rarity"
    )
    ranked = lookup(members, ranks, ["element"], "inner").select(
        "owner", "size", "rarity"
    )
    positions = Timeline(["owner"], ["rarity"], _ELEMENTS_PER_SLICE).with_running(
        ranked, before=sum_before(F.lit(1))
    )
    return positions.select(
        "owner", "size", "rarity", (F.col("size") - F.col("before") - 1).alias("after")
    )


def _find_candidate_pairs(ranked_elements: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of a smaller set `a` and a larger set `b` that pass the prefix and position filters."""

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        """Return the overlap needed to reach the threshold, less an epsilon so rounding never drops a pair."""
        return (size_a + size_b) * (threshold / (1 + threshold) - 1e-12)

    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    overlap_bound = F.col("after") + _MIN_PREFIX_OVERLAP
    prefixes_a = ranked_elements.filter(overlap_bound >= min_overlap(size, size)).toDF(
        "a", "size_a", "rarity", "after_a"
    )
    prefixes_b = ranked_elements.filter(
        overlap_bound >= min_overlap(size * threshold, size)
    ).toDF("b", "size_b", "rarity", "after_b")
    return (
        tiled_join(prefixes_a, prefixes_b, ["rarity"])
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(
            F.least(size_a, F.least("after_a", "after_b") + _MIN_PREFIX_OVERLAP)
            >= min_overlap(size_a, size_b)
        )
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .filter(
            F.col("count")
            >= F.least(F.lit(_MIN_PREFIX_OVERLAP), min_overlap(size_a, size_b))
        )
        .drop("count")
    )


def _compute_overlaps(candidates: DataFrame, ranked_elements: DataFrame) -> DataFrame:
    elements = ranked_elements.select("owner", "rarity")
    probes = tiled_join(
        stage(candidates), elements.withColumnRenamed("owner", "a"), ["a"]
    )
    matches = lookup(
        probes, elements.withColumnRenamed("owner", "b"), ["b", "rarity"], "semi"
    )
    shared_count = F.count("*")
    similarity = shared_count / (F.col("size_a") + F.col("size_b") - shared_count)
    overlaps = matches.groupBy(*candidates.columns).agg(
        shared_count.alias("shared"), similarity.alias("similarity")
    )
    return overlaps.drop("size_a", "size_b")


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all the owner pairs they represent."""
    left, right = (
        owners.select("delegate", "owner").toDF(side, f"owner_{side}") for side in "ab"
    )
    return (
        tiled_join(lookup(left, pairs, ["a"], "inner"), right, ["b"])
        .filter((F.col("a") != F.col("b")) | (F.col("owner_a") < F.col("owner_b")))
        .select(
            F.least("owner_a", "owner_b").alias("first"),
            F.greatest("owner_a", "owner_b").alias("second"),
            "shared",
            "similarity",
        )
    )
