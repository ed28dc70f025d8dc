"""Test that jobs do not shuffle, sort or broadcast more data than necessary."""

import re
from itertools import permutations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playlake.model.plays import deduplicate_plays, build_songplay_fact
from playlake.model.specs import SONGPLAYS
from playlake.model.star import Star
from playlake.operators import pagerank, ranking
from playlake.operators.joins import prefilter_by_keys, size_aware_anti_join
from playlake.plans.compaction import compact, compact_fact, get_partition_file_stats
from playlake.registry import QUERIES
from playlake.sources import tables
from playlake.sources.layout import deal
from playlake.sources.schemas import INT, LONG, columns
from tests.archives import write_archive
from tests.comparing import to_sorted_tuples
from tests.executions import executed_plans
from tests.faults import crash_at
from tests.large_catalog import (
    assert_only_redeliveries_are_ranked,
    make_constrained_session,
    write_catalog_archive,
)
from tests.rows import (
    make_event,
    make_events_df,
    make_df,
    make_song_record,
    make_tracks_df,
)

TRANSITION_SCHEMA = "source string, target string, probability double"
HUB_TRANSITIONS = [
    *(("hub", f"S{n}", 1 / 12) for n in range(12)),
    ("S0", "hub", 1.0),
    ("S1", None, 1.0),
    (None, "S0", 1.0),
]


def get_shuffled_columns(df, capsys, partitioning_substring: str) -> list[set[str]]:
    """Return the input columns of each shuffle in `df`'s plan whose partitioning contains `partitioning_substring`."""
    df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    return [
        set(re.findall(r"(\w+)#", input_cols))
        for input_cols, partitioning in exchanges
        if partitioning_substring in partitioning
    ]


def test_pagerank_iterations_do_not_broadcast_scores(spark, monkeypatch, capsys):
    original_step = pagerank._step
    join_strategies = set()

    def record_join_strategy(*args):
        scores = original_step(*args)
        scores.explain()
        join_strategies.add(re.search(r"\w+Join", capsys.readouterr().out)[0])
        return scores

    monkeypatch.setattr(pagerank, "_step", record_join_strategy)
    assert (
        pagerank.pagerank(make_df(spark, HUB_TRANSITIONS, TRANSITION_SCHEMA)).count()
        == 14
    )
    assert join_strategies == {"ShuffledHashJoin"}


def test_sharding_hub_transitions_preserves_pagerank_scores(spark, monkeypatch):
    expected = dict(
        pagerank.pagerank(make_df(spark, HUB_TRANSITIONS, TRANSITION_SCHEMA)).collect()
    )
    monkeypatch.setattr(pagerank, "_MOVES_PER_SHARE", 3)
    assert dict(
        pagerank.pagerank(make_df(spark, HUB_TRANSITIONS, TRANSITION_SCHEMA)).collect()
    ) == pytest.approx(expected)


def test_merge_with_large_catalog_ranks_only_redeliveries(spark, tmp_path):
    assert_only_redeliveries_are_ranked(spark, tmp_path, QUERIES["merge_songplays"])


def test_prefilter_applies_when_incoming_keys_are_too_large_to_broadcast(spark):
    session = make_constrained_session(spark)
    incoming_df = session.range(997, 2_000).selectExpr("int(id) AS id")
    assert to_sorted_tuples(
        prefilter_by_keys(session.range(1_000), incoming_df, ["id"])
    ) == [(997,), (998,), (999,)]


def test_packing_omits_only_derivable_ids_and_round_trips(spark):
    plays = deduplicate_plays(
        make_events_df(
            spark, make_event(), make_event(ts=2**62), make_event(userid="guest")
        )
    )
    fact_df = build_songplay_fact(plays, make_tracks_df(spark, make_song_record()))
    df = fact_df.union(
        fact_df.withColumn("songplay_id", F.when(F.isnull("start_time"), "foreign"))
    )
    assert SONGPLAYS.packed(df).filter("songplay_id IS NULL").count() == 1
    assert to_sorted_tuples(
        SONGPLAYS.unpacked(SONGPLAYS.packed(df))
    ) == to_sorted_tuples(df)


def test_stream_with_large_catalog_ranks_only_redeliveries(spark, tmp_path):
    assert_only_redeliveries_are_ranked(spark, tmp_path, QUERIES["stream_songplays"])


def test_rematch_with_large_catalog_ranks_only_redeliveries(spark, tmp_path):
    assert_only_redeliveries_are_ranked(spark, tmp_path, QUERIES["rematch_plays"])


def test_rewrite_shuffles_only_small_partitions(spark, lake, monkeypatch):
    spec = tables.TableSpec(
        "numbers", columns(id=LONG, year=INT), partition_by=("year",)
    )
    table = tables.ParquetTable(spark, lake.root, spec, rows_per_file=20_000)
    df = spark.range(11_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 1999 WHEN id < 8000 THEN 2000 END AS year"
    )
    for _ in range(4):
        table.append(df)
    rows_before = to_sorted_tuples(table.read())
    repartition_spy = Mock(side_effect=tables.deal)
    monkeypatch.setattr(tables, "deal", repartition_spy)
    compact(table)
    assert [call.args[2] for call in repartition_spy.call_args_list] == [{(1999,): 1}]
    assert to_sorted_tuples(get_partition_file_stats(table)) == [
        (1999, 20, 1),
        (2000, 31_980, 2),
        (None, 12_000, 1),
    ]
    assert to_sorted_tuples(table.read()) == rows_before
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.fixture
def large_years(spark, lake):
    """Create a table with two large partitions (one for the null year) containing null and duplicate ids."""
    table = lake.table(
        tables.TableSpec("numbers", columns(id=LONG, year=INT), partition_by=("year",))
    )
    table.append(
        spark.range(24_000).selectExpr(
            "nullif(id % 7, 0) AS id", "IF(id < 13000, 2000, NULL) AS year"
        )
    )
    return table


def test_rewrite_publishes_large_partitions_without_sorting(spark, large_years):
    rows_before = to_sorted_tuples(large_years.read())
    with executed_plans(spark) as plans:
        large_years.rewrite(large_years.partitions(), large_years.read())
    publish_plans = [plan for plan in plans if "partitionOverwriteMode=dynamic" in plan]
    assert publish_plans and not any("Sort" in plan for plan in publish_plans)
    assert to_sorted_tuples(get_partition_file_stats(large_years)) == [
        (2000, 13_000, 1),
        (None, 11_000, 1),
    ]
    assert to_sorted_tuples(large_years.read()) == rows_before


def test_recover_completes_partially_published_rewrite(large_years):
    negated_df = large_years.read().withColumn("id", -F.col("id"))
    expected = to_sorted_tuples(negated_df)
    with crash_at(
        tables.ParquetTable,
        "_replace",
        lambda table, df: not df.filter("year = 2000").isEmpty(),
    ):
        large_years.rewrite(large_years.partitions(), negated_df)
    large_years.recover()
    assert to_sorted_tuples(large_years.read()) == expected


@pytest.mark.parametrize("known", [10, 100, 200])
def test_anti_join_keeps_unmatched_rows_on_hash_collision(spark, known):
    ids_df = make_constrained_session(spark).range(known)
    left, right = (
        ids_df.selectExpr(*pair).toDF("a", "b")
        for pair in permutations(["id", "bigint(NULL)"])
    )
    assert to_sorted_tuples(
        size_aware_anti_join(left.union(right), left, ["a", "b"])
    ) == to_sorted_tuples(right)


def test_daily_load_with_large_catalog_ranks_only_redeliveries(spark, tmp_path):
    assert_only_redeliveries_are_ranked(
        spark, tmp_path, QUERIES["daily_incremental_load"]
    )


def test_schema_drift_aggregates_before_sorting(spark, tmp_path, capsys):
    files = ("b.json", "a.json", "b.json")
    lines = [
        {"file_path": name, "line_no": n, "line": '{"ts": 1}'}
        for n, name in enumerate(files)
    ]
    drift_df = QUERIES["log_schema_drift"](
        spark, write_archive(tmp_path, log_lines=lines)
    )
    drift_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("- Exchange")[2]
    assert to_sorted_tuples(drift_df) == [("ts", "number", 3, True, "a.json")]


def test_recommend_songs_with_large_catalog_ranks_only_redeliveries(spark, tmp_path):
    assert_only_redeliveries_are_ranked(spark, tmp_path, QUERIES["recommend_songs"])


def test_catalog_join_shuffles_raw_play_key_without_derived_columns(
    spark, unbroadcast_spark, tmp_path, capsys
):
    archive = write_catalog_archive(tmp_path)
    star = Star.from_archive(unbroadcast_spark, archive)
    fact_df = star.traced_plays(star.measured_tracks).select(*SONGPLAYS.schema.names)
    play_cols, _ = get_shuffled_columns(fact_df, capsys, "title_key")
    assert "ts" in play_cols and not play_cols & {
        "user_id",
        "session_id",
        "start_time",
        "year",
        "month",
    }
    assert to_sorted_tuples(fact_df) == to_sorted_tuples(
        QUERIES["fact_songplays"](spark, archive)
    )


def test_columns_used_only_for_task_assignment_are_not_shuffled(spark, capsys):
    df = spark.range(12).selectExpr("id", "id % 2 AS day", "int(id DIV 2) AS lot")
    repartitioned_df = deal(df, ["day"], {(0,): 1, (1,): 2}, F.col("lot")).select(
        "id", F.spark_partition_id()
    )
    assert get_shuffled_columns(repartitioned_df, capsys, "REPARTITION") == [
        {"id", "_task"}
    ]
    assert dict(repartitioned_df.collect()) == {
        n: (0, 1, 0, 2)[n % 4] for n in range(12)
    }


def test_compaction_report_shuffles_only_ids_duplicated_within_a_month(
    spark, lake, monkeypatch
):
    ids = [
        *((str(n), 2026, 9) for n in range(200)),
        ("7", 2026, 9),
        ("7", 2026, 10),
        (None, 2026, 11),
    ]
    ids += [("7", None, None), (None, None, None), ("8", 9, None), ("8", None, 9)]
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in SONGPLAYS.schema[1:-2]
    }
    fact_table = lake.table(SONGPLAYS)
    ranking_spy = Mock(side_effect=ranking.top_per_key)
    fact_table.overwrite(
        make_df(spark, ids, "songplay_id string, year int, month int").withColumns(
            null_cols
        )
    )
    monkeypatch.setattr(ranking, "top_per_key", ranking_spy)
    partition_counts = set(
        to_sorted_tuples(
            compact_fact(fact_table).select("year", "month", "plays", "distinct_ids")
        )
    )
    null_partition_counts = {(None, None, 2, 1), (9, None, 1, 1), (None, 9, 1, 1)}
    assert partition_counts == {
        (2026, 9, 201, 200),
        (2026, 10, 1, 1),
        (2026, 11, 1, 0),
        *null_partition_counts,
    }
    assert [call.args[0].count() for call in ranking_spy.call_args_list] == [4]
