"""Top-k similar items, by the exact Jaccard similarity of the groups in which they occur.

Counting co-occurrences requires a self-join within each group, which is cheap for typical groups but prohibitive
for wide ones (those with many items). Pairs from wide groups are therefore never materialized. Each item stores its
wide-group membership as a bitmask, and the popcount of the AND of two masks gives the number of shared wide groups.

Pairs that share only wide groups need a separate search. Items with the same mask and group count are equivalent,
so they share one query, and for each mask only the few items with the lowest group counts can be in any top k.
The remaining masks are compared in tiles, each of which emits only its top candidates per query.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import explode_symmetric_pairs, all_not_null
from playlake.operators.joins import (
    lookup,
    broadcast_or_salted_lookup,
    salted_lookup,
    tiled_join,
)
from playlake.operators.ranking import add_global_row_number, top_per_key
from playlake.sources.scratch import stage

_TILE = 1_024


def find_top_similar_items(
    occurrences: DataFrame,
    group: Sequence[str],
    item: str,
    size: int,
    min_shared: int,
    wide_threshold: int = 256,
) -> DataFrame:
    """For each `item`, find the `size` most similar `other` items that share at least `min_shared` groups.

    Returns item, rank, other, shared and similarity; ties go to the lower item. `wide_threshold` only
    controls which groups are encoded in the bitmask and never changes the result.
    """
    members = stage(occurrences.select(*group, F.col(item).alias("item")).distinct())
    wide_groups = _select_bitmask_groups(members, group, wide_threshold)
    bits = wide_groups.count()
    members_with_bits = (
        broadcast_or_salted_lookup(members, wide_groups, group, by=["item"])
        if bits
        else members
    )
    mask = _mask(F.collect_list("bit"), bits) if bits else F.array().cast("array<long>")
    items = members_with_bits.groupBy("item").agg(
        F.count("*").alias("groups"), mask.alias("mask")
    )
    items = stage(items.filter(F.col("groups") >= min_shared))
    if bits:
        pairs = (
            _count_cooccurrences(
                members_with_bits.filter(~all_not_null("bit")).drop("bit"), group, 1
            )
            .unionByName(
                _find_bitmask_candidates(items, size, min_shared).withColumn(
                    "count", F.lit(0)
                )
            )
            .groupBy("item", "other")
            .agg(F.sum("count").alias("count"))
        )
    else:
        pairs = _count_cooccurrences(members, group, min_shared)
    shared = F.col("shared")
    shared_bit_counts = F.zip_with(
        "mask",
        "other_mask",
        lambda left_word, right_word: F.bit_count(left_word.bitwiseAND(right_word)),
    )
    scored_pairs = (
        lookup(
            lookup(pairs, items, ["item"], "inner"),
            _rename_as_other(items),
            ["other"],
            "inner",
        )
        .withColumn(
            "shared", F.aggregate(shared_bit_counts, "count", lambda acc, x: acc + x)
        )
        .filter(shared >= min_shared)
        .withColumn(
            "similarity", shared / (F.col("groups") + F.col("other_groups") - shared)
        )
    )
    top_pairs = top_per_key(
        scored_pairs, ["item"], [F.desc("similarity"), "other"], size, "rank"
    )
    return top_pairs.select("item", "rank", "other", "shared", "similarity")


def _select_bitmask_groups(
    members: DataFrame, group: Sequence[str], wide_threshold: int
) -> DataFrame:
    """Select the groups to encode in the bitmask and assign each a `bit`, largest group first.

    The n-th bit lengthens every mask, so it is worthwhile only if it saves more than n pairs per member. This keeps
    the number of bits below the square root of the row count without a fixed limit.
    """
    wide_groups = stage(
        members.groupBy(*group).count().filter(F.col("count") > wide_threshold)
    )
    if wide_groups.isEmpty():
        return wide_groups
    ranked = add_global_row_number(
        wide_groups, [F.desc("count"), *group], "rank"
    ).filter(F.col("rank") <= F.col("count"))
    return stage(ranked.select(*group, (F.col("rank") - 1).cast("int").alias("bit")))


def _count_cooccurrences(
    members: DataFrame, group: Sequence[str], min_shared: int
) -> DataFrame:
    """Return the `count` of groups shared by each pair of items, in both directions."""
    pairs = tiled_join(
        members, members.withColumnRenamed("item", "other"), group
    ).filter(F.col("item") < F.col("other"))
    pair_counts = (
        pairs.groupBy("item", "other").count().filter(F.col("count") >= min_shared)
    )
    return pair_counts.select(explode_symmetric_pairs("item", "other"), "count")


def _find_bitmask_candidates(items: DataFrame, size: int, min_shared: int) -> DataFrame:
    """Return each item's most similar `other` items, counting only wide groups as shared."""
    # Keep one extra candidate, since an item may match itself.
    top_k = size + 1
    # Prefix filtering: items that share enough groups must overlap before their last `min_shared - 1` set bits.
    set_bits = _decode_bitmask(F.col("mask"))
    eligible = items.withColumn("bits", set_bits).filter(F.size("bits") >= min_shared)
    eligible = eligible.withColumn(
        "bits", F.slice("bits", 1, F.size("bits") - min_shared + 1)
    )
    queries = stage(
        eligible.groupBy("mask", "groups", "bits").agg(F.min("item").alias("item"))
    )
    candidates = top_per_key(
        eligible, ["mask"], ["groups", "item"], top_k, "rank"
    ).drop("rank")
    search_rows = queries.withColumn("searches", F.lit(True)).unionByName(
        candidates.withColumn("searches", F.lit(False))
    )

    def find_top_k_in_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["searches"].to_numpy()
        left = tile.filter(is_query)
        right = tile.filter(~is_query).sort_by("item")
        shared = np.zeros((len(left), len(right)), np.int32)
        words = (
            np.array(side["mask"].to_pylist(), np.int64).view(np.uint64).T
            for side in (left, right)
        )
        for left_words, right_words in zip(*words):
            shared += np.bitwise_count(left_words[:, None] & right_words)
        union_size = (
            left["groups"].to_numpy()[:, None] + right["groups"].to_numpy() - shared
        )
        similarity = np.where(shared >= min_shared, shared / union_size, 0)
        top_indices = np.argsort(-similarity, axis=1, stable=True)[:, :top_k]
        rows, ranks = np.nonzero(np.take_along_axis(similarity, top_indices, axis=1))
        columns = top_indices[rows, ranks]
        result_arrays = (
            left["item"].take(rows),
            right["item"].take(columns),
            similarity[rows, columns],
        )
        return pa.table(dict(zip(("searcher", "other", "similarity"), result_arrays)))

    schema = items.selectExpr(
        "item AS searcher", "item AS other", "double(null) AS similarity"
    ).schema
    tile_matches = (
        _assign_tiles(stage(search_rows))
        .groupBy("bit", "row", "column")
        .applyInArrow(find_top_k_in_tile, schema)
        .distinct()
    )
    top_matches = top_per_key(
        tile_matches, ["searcher"], [F.desc("similarity"), "other"], top_k, "rank"
    )
    query_keys = queries.select("mask", "groups", F.col("item").alias("searcher"))
    matches_by_query = stage(
        query_keys.join(
            top_matches.groupBy("searcher").agg(
                F.collect_list("other").alias("others")
            ),
            "searcher",
        )
    )
    pairs = salted_lookup(
        items, matches_by_query, ["mask", "groups"], "inner", by=["item"]
    )
    return pairs.select("item", F.explode("others").alias("other")).filter(
        F.col("item") != F.col("other")
    )


def _assign_tiles(search_rows: DataFrame) -> DataFrame:
    """Partition each wide group into a grid of tiles, hashing queries to a `row` and candidates to a `column`."""
    entries = search_rows.withColumn("bit", F.explode("bits")).drop("bits")
    is_query = F.col("searches")
    grid_sizes = entries.groupBy("bit").agg(
        F.ceil(F.count_if(is_query) / _TILE).alias("rows"),
        F.ceil(F.count_if(~is_query) / _TILE).alias("columns"),
    )

    def explode_tile_indices(count_column: str, is_hashed_axis: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("item"), count_column) + 1)
        return F.explode(
            F.when(is_hashed_axis, hashed_index).otherwise(
                F.sequence(F.lit(1), count_column)
            )
        )

    with_grid_sizes = broadcast_or_salted_lookup(
        entries, grid_sizes, ["bit"], by=["item"]
    )
    return with_grid_sizes.withColumn(
        "row", explode_tile_indices("rows", is_query)
    ).withColumn("column", explode_tile_indices("columns", ~is_query))


def _rename_as_other(items: DataFrame) -> DataFrame:
    return items.withColumnsRenamed(
        {"item": "other", "groups": "other_groups", "mask": "other_mask"}
    )


def _mask(set_bits: Column, bits: int) -> Column:
    """Encode the positions in `set_bits` as a bitmask, stored as an array of 64-bit words."""

    def encode_word(word_index: Column) -> Column:
        word_bits = F.filter(set_bits, lambda bit: F.shiftright(bit, 6) == word_index)
        values = F.transform(
            word_bits,
            lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64),
        )
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x)
        )

    return F.transform(F.sequence(F.lit(0), F.lit((bits - 1) // 64)), encode_word)


def _decode_bitmask(mask: Column) -> Column:
    """Return the positions of the set bits in ascending order. This is the inverse of `_mask`."""

    def decode_word(word: Column, word_index: Column) -> Column:
        return F.filter(
            F.sequence(64 * word_index, 64 * word_index + 63),
            lambda bit: F.getbit(word, bit % 64) == 1,
        )

    return F.flatten(F.transform(mask, decode_word))
