"""Tests for query plan properties that keep jobs fast and stable on a cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playlake.model.songs import max_track_bytes
from playlake.model.star import Star
from playlake.operators import joins
from playlake.operators.joins import (
    BROADCAST_LIMIT_KEY,
    fits_broadcast,
    lookup,
    estimate_row_bytes,
)
from playlake.parallel import run_concurrently
from playlake.registry import QUERIES
from playlake.sources.scratch import checkpoint, get_scratch_root, stage
from tests.archives import write_archive
from tests.comparing import to_sorted_tuples
from tests.rows import (
    make_event,
    make_events_df,
    make_df,
    make_song_record,
    make_song_records_df,
)


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def hit_archive(tmp_path_factory):
    """Write a skewed archive: a third of the plays are of one song, and another third have a null song."""
    records = [make_song_record(song_id=f"S{n}", title=str(n)) for n in range(500)]
    titles = [title for n in range(6_000) for title in ("0", None, str(n % 500))]
    events = [
        make_event(ts=n, userid=str(n % 50), level="paid", song=title)
        for n, title in enumerate(titles)
    ]
    return write_archive(
        tmp_path_factory.mktemp("hit"), song_records=records, log_events=events
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*)", plan)


def test_log_is_shuffled_once_with_small_catalog(spark, sample_archive, final_plan):
    plan = final_plan(Star.from_archive(spark, sample_archive).songplays)
    log_side, _, catalog_side = plan.partition("BroadcastQueryStage")
    assert len(find_shuffles(log_side)) == 1 and "BroadcastHashJoin" in log_side
    assert "userid" in log_side and "userid" not in catalog_side
    assert "EqualTo(page,NextSong)" in plan and "Python" not in plan


def test_oversized_catalog_is_not_broadcast(
    unbroadcast_spark, sample_archive, final_plan
):
    plan = final_plan(Star.from_archive(unbroadcast_spark, sample_archive).songplays)
    assert re.search("SortMergeJoin.*title_key", plan)
    assert all("[_hot#" in join for join in re.findall("BroadcastHashJoin.*", plan))


@pytest.mark.parametrize(
    "name",
    "fact_songplays monthly_top_artists approx_artist_listeners approx_twin_listeners artist_payout_shares".split(),
)
def test_skewed_song_join_is_spread_across_tasks(
    unbroadcast_spark, hit_archive, monkeypatch, name
):
    lookup_spy = Mock(side_effect=lookup)
    monkeypatch.setattr(joins, "lookup", lookup_spy)
    QUERIES[name](unbroadcast_spark, hit_archive)
    ((plays_df, _, join_keys, _),) = (
        call.args for call in lookup_spy.call_args_list if "title_key" in call.args[2]
    )
    partition_counts_df = (
        plays_df.repartition(32, *join_keys).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.1


def test_skew_join_matches_broadcast_join(spark, unbroadcast_spark, hit_archive):
    skew_rows, broadcast_rows = (
        to_sorted_tuples(QUERIES["fact_songplays"](session, hit_archive))
        for session in (unbroadcast_spark, spark)
    )
    assert skew_rows == broadcast_rows


def test_max_track_bytes_counts_long_name_only_for_its_artist(spark):
    records = [
        make_song_record(
            song_id=f"S{n}", artist_id=f"A{n}", artist_name="x" * (9 if n else 10_000)
        )
        for n in range(100)
    ]
    assert max_track_bytes(make_song_records_df(spark, *records)) < 40_000


@pytest.mark.parametrize(("limit", "fits"), [("2100", True), ("2000", False)])
def test_fits_broadcast_counts_bytes_not_rows(spark, limit, fits):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, limit)
    assert (
        fits_broadcast(
            make_df(session, [(1, "é" * 1_000), (2, None)], "id int, text string")
        )
        == fits
    )


def test_max_track_bytes_covers_names_from_other_records_and_lowercase_expansion(spark):
    records_without_location = [
        make_song_record(
            song_id=f"S{n}", title=f"İ{n}", artist_name="A", artist_location=None
        )
        for n in range(20)
    ]
    star = Star(
        make_song_records_df(
            spark,
            make_song_record(song_id=None, artist_name="İ" * 500),
            *records_without_location,
        ),
        make_events_df(spark),
    )
    assert (
        30_000
        < star.tracks.agg(F.sum(estimate_row_bytes(star.tracks))).first()[0]
        <= max_track_bytes(star.records)
    )


@pytest.mark.parametrize(
    "name", ["clean_plays", "dim_users", "dim_songs", "dim_artists"]
)
def test_hot_keys_are_deduplicated_before_shuffle(
    spark, sample_archive, final_plan, name
):
    first_stage = final_plan(QUERIES[name](spark, sample_archive)).rpartition(
        "- Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", first_stage)


def test_plays_scan_prunes_unused_columns(spark, sample_archive, final_plan):
    scan_match = re.search(
        r"FileScan parquet \[(.*?)\]",
        final_plan(Star.from_archive(spark, sample_archive).plays()),
    )
    expected = {"userid", "sessionid", "iteminsession", "ts", "page", "corrupt_record"}
    assert set(re.findall(r"(\w+)#", scan_match[1])) == expected


@pytest.mark.parametrize("name", ["monthly_level_changes"])
def test_timeline_branches_share_one_shuffle(spark, sample_archive, final_plan, name):
    plan = final_plan(QUERIES[name](spark, sample_archive))
    assert sum("_slice" in shuffle for shuffle in find_shuffles(plan)) == 1


def test_lookup_uses_skew_join_with_aggregated_dimension(
    skew_sensitive_spark, final_plan
):
    session = skew_sensitive_spark
    skewed_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    dimension_df = session.range(60_000).groupBy(F.col("id").alias("key")).count()
    assert "skew=true" in final_plan(lookup(skewed_df, dimension_df, ["key"]))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_concurrent_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), int
        ) == ["nightly", 0]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
