"""Test the generic operators against brute-force results on small random inputs with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.operators import cooccurrence
from playlake.operators.communities import detect_communities
from playlake.operators.components import find_connected_components
from playlake.operators.cooccurrence import find_top_similar_items
from playlake.operators.diff import find_changed_rows
from playlake.operators.joins import (
    lookup,
    prefilter_by_keys,
    salted_lookup,
    tiled_join,
    without,
)
from playlake.operators.kmeans import refine_centroids
from playlake.operators.pagerank import pagerank
from playlake.operators.ranking import add_global_row_number
from playlake.operators.similar_sets import find_similar_sets
from tests.comparing import assert_same_rows, sort_rows, to_sorted_tuples
from tests.rows import make_df


@pytest.fixture
def chance():
    return random.Random(3)


def group_into_sets(pairs) -> dict[object, set]:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = make_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = make_df(
        spark, [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )
    assert to_sorted_tuples(lookup(df, lookup_df, ["key"])) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert to_sorted_tuples(
        lookup(df, lookup_df, ["key"], "inner", nulls_match=True)
    ) == [(1, "one"), (None, "none")]
    assert to_sorted_tuples(without(df, lookup_df, ["key"])) == [(2,)]
    assert to_sorted_tuples(prefilter_by_keys(lookup_df, df, ["key"])) == [
        (1, "one"),
        (None, "none"),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_lookup(unbroadcast_spark, chance, how):
    df = make_df(
        unbroadcast_spark,
        [(chance.choice([0, 1, n, None]), n) for n in range(2_000)],
        "key int, n int",
    )
    lookup_df = make_df(
        unbroadcast_spark,
        [(key, "a") for key in (0, 0, None, *range(2, 900))],
        "key int, name string",
    )
    assert to_sorted_tuples(
        salted_lookup(df, lookup_df, ["key"], how, by=["n"])
    ) == to_sorted_tuples(lookup(df, lookup_df, ["key"], how))


def test_tiled_join_matches_inner_join(spark, chance):
    left, right = (
        [(chance.choice([0, 0, 0, 1, 2, n, None]), n // 2) for n in range(size)]
        for size in (90, 50)
    )
    joined_df = tiled_join(
        make_df(spark, left, "key int, a int"),
        make_df(spark, right, "key int, b int"),
        ["key"],
        tile=7,
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key is not None
    ]
    assert to_sorted_tuples(joined_df) == sort_rows(expected)


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_global_row_number(session.range(500), [F.desc("id")], "position")
    assert dict(numbered_df.collect()) == {value: 500 - value for value in range(500)}


def test_changed_rows_compares_nulls_as_equal(spark):
    old_df = make_df(
        spark, [(1, None), (2, "b"), (None, "c"), (5, "gone")], "id int, text string"
    )
    new_df = make_df(
        spark, [(1, None), (2, None), (None, "c"), (4, None)], "id int, text string"
    )
    assert to_sorted_tuples(find_changed_rows(old_df, new_df, ["id"])) == [
        (2, "changed", "b", None),
        (4, "added", None, None),
    ]


def test_connected_components_handle_long_chain_hub_and_self_loop(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 260)),
        (200, 299),
        (500, 500),
    ]
    expected = {node: 0 for node in range(1, 100)} | {
        node: 200 for node in (*range(201, 260), 299)
    }
    assert (
        dict(find_connected_components(make_df(spark, edges, "a int, b int")).collect())
        == expected
    )


def get_expected_top_three_neighbors(rows: list[tuple], min_shared: int) -> list[tuple]:
    groups_by_item = group_into_sets((item, group) for group, item in rows)
    expected = []
    for item, item_groups in groups_by_item.items():
        shared_counts = {
            neighbor: len(item_groups & neighbor_groups)
            for neighbor, neighbor_groups in groups_by_item.items()
            if neighbor != item
        }
        candidates = [
            (-count / len(item_groups | groups_by_item[neighbor]), neighbor)
            for neighbor, count in shared_counts.items()
            if count >= min_shared
        ]
        top_neighbors = enumerate(sorted(candidates)[:3], 1)
        expected += [
            (item, rank, neighbor, shared_counts[neighbor], -score)
            for rank, (score, neighbor) in top_neighbors
        ]
    return expected


@pytest.mark.parametrize(
    ("wide_above", "min_shared"), [(1, 2), (12, 1), (12, 2), (1_000, 2)]
)
def test_top_similar_items_are_exact_for_any_wide_group_threshold(
    spark, chance, wide_above, min_shared
):
    group_sizes = [60, 55, 40, 20, *(chance.randint(1, 5) for _ in range(110))]
    rows = [
        (group, item)
        for group, size in enumerate(group_sizes)
        for item in chance.sample(range(size + 25), size)
    ]
    rows += [(group, item) for group in range(200, 230) for item in (3, 90, 91)]
    occurrences = make_df(spark, rows + rows[:50], "group int, item int")
    actual_df = find_top_similar_items(
        occurrences, ["group"], "item", 3, min_shared, wide_above
    )
    assert_same_rows(
        to_sorted_tuples(actual_df), get_expected_top_three_neighbors(rows, min_shared)
    )


@pytest.mark.parametrize("wide_groups", [64, 200])
def test_top_similar_items_are_exact_with_many_wide_groups(
    unbroadcast_spark, chance, monkeypatch, wide_groups
):
    monkeypatch.setattr(cooccurrence, "_TILE", 100)
    group_sizes = [270] * wide_groups + [5] * 300
    rows = [
        (group, f"é{item}")
        for group, size in enumerate(group_sizes)
        for item in chance.sample(range(700), size)
    ]
    actual_df = find_top_similar_items(
        make_df(unbroadcast_spark, rows, "group int, item string"),
        ["group"],
        "item",
        3,
        2,
    )
    assert_same_rows(
        to_sorted_tuples(actual_df), get_expected_top_three_neighbors(rows, 2)
    )


@pytest.mark.parametrize(("threshold", "min_size"), [(0.3, 1), (0.5, 4), (1.0, 1)])
def test_find_similar_sets_returns_all_pairs_meeting_threshold(
    spark, chance, threshold, min_size
):
    base_sets = [chance.sample(range(40), chance.randint(1, 20)) for _ in range(8)]
    sets = {
        owner: {0, *(n for n in chance.choice(base_sets) if chance.random() < 0.8)}
        for owner in range(60)
    }
    sets |= {owner: sets[0] for owner in range(60, 75)}
    eligible_sets = {
        owner: elements for owner, elements in sets.items() if len(elements) >= min_size
    }
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets.items(), 2)
    ]

    memberships = make_df(
        spark,
        [(owner, n) for owner in sets for n in sets[owner]] * 2,
        "owner int, element int",
    )
    actual_df = find_similar_sets(memberships, threshold, min_size)
    assert_same_rows(
        to_sorted_tuples(actual_df), [pair for pair in pairs if pair[-1] >= threshold]
    )


def test_pagerank_is_within_one_percent_with_dangling_nodes_and_rank_sinks(
    spark, chance
):
    edge_counts = Counter(
        (chance.randrange(25), chance.choice([0, chance.randrange(32)]))
        for _ in range(120)
    )
    edge_counts.update([(30, 30), (31, 32), (32, 33), (33, 31), (0, 31)])
    out_degrees = Counter(source for source, _ in edge_counts.elements())
    transitions = [
        (source, target, count / out_degrees[source])
        for (source, target), count in edge_counts.items()
    ]

    nodes = sorted({node for edge in edge_counts for node in edge})
    transition_matrix = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    transition_matrix[[nodes.index(source) for source in out_degrees]] *= 0.15
    for source, target, probability in transitions:
        transition_matrix[nodes.index(source), nodes.index(target)] += (
            0.85 * probability
        )
    exact_scores = dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))

    scores = dict(
        pagerank(
            make_df(spark, transitions, "source int, target int, probability double")
        ).collect()
    )
    assert scores == pytest.approx(exact_scores, rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_communities_separate_cliques_that_share_a_hub(unbroadcast_spark):
    cliques = [{f"{name}{n}" for n in range(6)} for name in "abc"]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [("hub", node, 1) for clique in cliques for node in clique]
    labels = detect_communities(
        make_df(unbroadcast_spark, edges, "a string, b string, weight bigint")
    ).collect()
    communities = group_into_sets(
        (label, node) for node, label in labels if node != "hub"
    )
    assert sorted(communities.values(), key=min) == cliques


def test_centroids_move_to_cluster_means_unless_cluster_is_empty(spark):
    points = make_df(spark, [(0.0,), (2.0,), (10.0,), (12.0,)], "x double")
    assert refine_centroids(points, ["x"], [[0.0], [3.0], [99.0]]) == [
        [1.0],
        [11.0],
        [99.0],
    ]
