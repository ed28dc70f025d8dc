"""Search MinHash buckets of any size for candidate pairs that would merge two near-duplicate groups.

Every such pair has a member outside the bucket's largest group, so only those members need to probe the rest. In
skewed buckets, such as when a third of all texts share boilerplate, an exact bound prunes members first. The
remaining members are compared by signature in tiles of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import Columns, append_batch_columns, list_column, map_groups
from playlake.llm.minhash import MinHash
from playlake.operators.joins import broadcast_or_salted_lookup
from playlake.sources.scratch import StagingArea

# A document's weight is its shingle count plus `_BASE_WEIGHT`. Each side of a tile totals about `_TILE_WEIGHT`.
_BASE_WEIGHT = 1_000
_TILE_WEIGHT = 250_000
# Above this many tile rows, replicating every member to each row costs more than pruning the bucket.
_MAX_PLAIN_ROWS = 2


def find_cross_group_candidates(
    members_df: DataFrame,
    sketches_df: DataFrame,
    texts_df: DataFrame,
    minhash: MinHash,
    staging: StagingArea,
) -> DataFrame:
    """Return candidates per tile (`trial`): document `key`, `group`, and `partners` passing the MinHash estimate."""
    # Skip buckets of two: their only pair was already checked in the comparison against the bucket's hub.
    members_df = staging(
        members_df.filter(F.col("size") > 2).select(
            "bucket", "band", "key", "group", "n_shingles"
        )
    )
    members_df = members_df.withColumn("leads", F.lit(True))
    grids_df = staging(_plan_tile_grids(members_df))
    skewed_buckets_df = grids_df.filter(F.col("rows") > _MAX_PLAIN_ROWS).select(
        "bucket"
    )
    if skewed_buckets_df.count():
        regular_members_df = broadcast_or_salted_lookup(
            members_df, skewed_buckets_df, ["bucket"], "anti", by=["key"]
        )
        skewed_members_df = staging(
            broadcast_or_salted_lookup(
                members_df, skewed_buckets_df, ["bucket"], "semi", by=["key"]
            )
        )
        members_df = staging(
            regular_members_df.unionByName(
                _filter_linkable_members(skewed_members_df, texts_df, minhash, staging)
            )
        )
        grids_df = staging(_plan_tile_grids(members_df))

    members_with_grid_df = broadcast_or_salted_lookup(
        members_df, grids_df, ["bucket"], "inner", by=["key"]
    )
    tiled_df = _tiled(
        members_with_grid_df.join(
            sketches_df.select("key", "bands", "signature"), "key"
        )
    )
    min_estimate = minhash.least_estimate()
    schema = "trial long, key long, group long, partners array<long>"
    return map_groups(
        tiled_df,
        "trial",
        lambda tile: _search_tile(tile, minhash, min_estimate),
        schema,
    )


def _filter_linkable_members(
    members_df: DataFrame, texts_df: DataFrame, minhash: MinHash, staging: StagingArea
) -> DataFrame:
    """Keep the members that could match another group in their bucket, and set their `leads` flag.

    A pair's overlap is at most the number of shingles either document shares with any other group. For the smaller
    document of a matching pair, that bound must meet the threshold against its own size, which makes it a leader
    (`leads`). For the larger, it must meet the threshold against the bucket's smallest leader.
    """

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = minhash.hashed_sets(batch["text"])
        return {
            "shingles": list_column(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
        }

    documents_df = texts_df.join(members_df.select("key", "group").distinct(), "key")
    shingle_sets_df = staging(
        append_batch_columns(
            documents_df, ["key", "group"], hash_shingles, "shingles array<long>"
        )
    )
    shingles_df = shingle_sets_df.select(
        "key", "group", F.explode("shingles").alias("shingle")
    )
    cross_group_df = (
        shingles_df.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("crosses"))
        .filter("crosses")
    )
    shared_shingles_df = broadcast_or_salted_lookup(
        shingles_df,
        staging(cross_group_df.select("shingle")),
        ["shingle"],
        "semi",
        by=["key"],
    )

    size = F.col("n_shingles")
    max_overlap = F.col("count")
    overlap_df = members_df.join(shared_shingles_df.groupBy("key").count(), "key")
    overlap_df = staging(
        overlap_df.withColumn("leads", minhash.is_enough(max_overlap, size, size))
    )
    min_leader_size_df = (
        overlap_df.filter("leads").groupBy("bucket").agg(F.min(size).alias("smallest"))
    )
    bounds_df = broadcast_or_salted_lookup(
        overlap_df, min_leader_size_df, ["bucket"], "inner", by=["key"]
    )
    return bounds_df.filter(
        minhash.is_enough(max_overlap, size, F.col("smallest"))
    ).select(*members_df.columns)


def _plan_tile_grids(members_df: DataFrame) -> DataFrame:
    """Compute the largest group (`main`) and tile grid size (`rows`, `columns`) of each multi-group bucket.

    Rows hold the probe side: the members outside `main`, or the leaders if their total weight is lower. Every
    cross-group match includes a member of each set, so either works.
    """
    weight = F.col("n_shingles") + _BASE_WEIGHT
    group_stats_df = members_df.groupBy("bucket", "group").agg(
        F.count("*").alias("size"),
        F.sum(weight).alias("weight"),
        F.sum(F.when(F.col("leads"), weight).otherwise(0)).alias("leading"),
    )

    def count_blocks(total_weight: Column) -> Column:
        return F.least(F.ceil(total_weight / _TILE_WEIGHT), F.sum("size"))

    non_main_weight = F.sum("weight") - F.max("weight")
    leader_weight = F.sum("leading")
    return (
        group_stats_df.groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("main"),
            (leader_weight < non_main_weight).alias("leaders_probe"),
            count_blocks(F.least(non_main_weight, leader_weight)).alias("rows"),
            count_blocks(F.sum("weight")).alias("columns"),
        )
        .filter(F.col("rows") > 0)
    )


def _tiled(placed: DataFrame) -> DataFrame:
    """Replicate each member to every tile in its grid column, and each probe member to every tile in its row too."""

    def build_tile_ids(
        count_col: str, to_coordinates: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        indices = F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)
        return F.transform(indices, lambda i: F.xxhash64("bucket", *to_coordinates(i)))

    row, column = (
        F.pmod(F.xxhash64("key"), count_col) for count_col in ("rows", "columns")
    )
    is_probe = F.when(F.col("leaders_probe"), F.col("leads")).otherwise(
        F.col("group") != F.col("main")
    )
    column_tiles = build_tile_ids("rows", lambda i: (i, column))
    row_tiles = build_tile_ids("columns", lambda i: (row, i))
    sides = F.posexplode(F.array(column_tiles, F.when(is_probe, row_tiles))).alias(
        "side", "tiles"
    )
    entries_df = placed.select(
        "key", "group", is_probe.alias("probes"), "band", "bands", "signature", sides
    )
    return entries_df.withColumn("trial", F.explode("tiles")).drop("tiles")


def _search_tile(
    tile: pa.Table, minhash: MinHash, min_estimate: float
) -> Iterator[Columns]:
    keys, groups, is_probe, band, side = (
        tile[name].to_numpy() for name in ("key", "group", "probes", "band", "side")
    )
    signatures = _lists_to_matrix(tile["signature"])
    left = np.flatnonzero(side == 1)
    right = np.flatnonzero(side == 0)
    rows, columns = np.nonzero(
        minhash.estimate_all(signatures[left], signatures[right]) >= min_estimate
    )
    left, right = left[rows], right[columns]
    # Deduplicate pairs: two probe members appear in both orders, and a pair appears in every band it shares.
    is_candidate = (groups[left] != groups[right]) & (
        ~is_probe[right] | (keys[left] < keys[right])
    )
    left = left[is_candidate]
    right = right[is_candidate]
    bands = _lists_to_matrix(tile["bands"])
    is_first_shared_band = np.argmax(bands[left] == bands[right], axis=1) == band[left]

    partners: dict[tuple[int, int], list[int]] = {}
    for left_index, right_index in zip(
        left[is_first_shared_band].tolist(), right[is_first_shared_band].tolist()
    ):
        partners.setdefault((keys[right_index], groups[right_index]), [])
        partners.setdefault((keys[left_index], groups[left_index]), []).append(
            keys[right_index]
        )
    if partners:
        candidate_keys, candidate_groups = zip(*partners)
        tile_ids = [tile["trial"][0].as_py()] * len(partners)
        yield {
            "trial": tile_ids,
            "key": candidate_keys,
            "group": candidate_groups,
            "partners": list(partners.values()),
        }


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
