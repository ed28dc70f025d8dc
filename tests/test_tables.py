"""Tests for Parquet tables: layout, crash-safe rewrites, compaction, versioning and the SQL catalog."""

from dataclasses import replace
from os.path import relpath
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playlake.plans.compaction import compact, get_partition_file_stats
from playlake.plans.lake import Lake
from playlake.plans.refresh import refresh_and_count
from playlake.sources import files
from playlake.sources.files import make_unique_name
from playlake.sources.schemas import INT, TEXT, columns
from playlake.sources.tables import ParquetTable, TableError, TableSpec
from playlake.sources.versions import VersionedTable
from tests.comparing import to_sorted_tuples
from tests.faults import crash_at
from tests.rows import list_parquet_files, make_df

NOTES = TableSpec(
    "notes", columns(id=INT, year=INT, text=TEXT), key=("id",), partition_by=("year",)
)
UNPARTITIONED_NOTES = replace(NOTES, partition_by=())
NOTES_WITH_AUTHOR = replace(NOTES, schema=columns(NOTES.schema, author=TEXT))
ROWS = [(1, 2000, "a"), (2, 2001, "b"), (3, None, "c")]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, list(rows), NOTES.schema)


@pytest.fixture
def table(lake, notes):
    notes_table = lake.table(NOTES)
    notes_table.overwrite(notes(*ROWS))
    return notes_table


def test_unwritten_table_reads_as_empty(lake):
    df = lake.table(NOTES).read()
    assert (df.columns, df.count()) == (NOTES.schema.names, 0)


def test_round_trip_preserves_column_order_and_null_partitions(table):
    assert to_sorted_tuples(table.read()) == ROWS
    assert table.partitions() == {(2000,), (2001,), (None,)}
    assert len(list_parquet_files(table.path)) == 3


def test_read_scans_only_requested_partitions(table):
    df = table.read([(None,), (1999,)])
    assert (to_sorted_tuples(df), len(df.inputFiles())) == ([ROWS[2]], 1)


def test_overwrite_replaces_only_partitions_in_input(table, notes):
    files_before = list_parquet_files(table.path)
    table.overwrite(notes((4, 2001, "d")))
    assert to_sorted_tuples(table.read()) == [ROWS[0], ROWS[2], (4, 2001, "d")]
    assert [
        path.partition("/")[0] for path in files_before - list_parquet_files(table.path)
    ] == ["year=2001"]


@pytest.mark.parametrize("max_files", [1, 3])
def test_unpartitioned_overwrite_replaces_all_rows_and_respects_max_files(
    lake, notes, max_files
):
    table = lake.table(UNPARTITIONED_NOTES)
    table.overwrite(notes(*ROWS))
    table.overwrite(
        notes(*((n, 0, "") for n in range(10, 50))).repartition(8), max_files
    )
    assert (table.read().count(), len(list_parquet_files(table.path))) == (
        40,
        max_files,
    )


def test_rewrite_can_read_target_table_and_empty_a_partition(table):
    table.rewrite([(2000,)], table.read([(2000,)]).withColumn("year", F.lit(1999)))
    assert to_sorted_tuples(table.read()) == [(1, 1999, "a"), *ROWS[1:]]


def test_rewrite_with_row_count_mismatch_is_not_published(table, notes):
    with pytest.raises(TableError, match="expected rows"):
        table.rewrite([(2000,)], notes(), expect={(2000,): 1})
    table.recover()
    assert to_sorted_tuples(table.read()) == ROWS


def test_recover_completes_interrupted_rewrite_with_missing_partition(table, tmp_path):
    with crash_at(ParquetTable, "_publish"):
        table.rewrite(
            [(2000,)],
            table.read([(2000,)]).withColumn("text", F.upper("text")),
            label="shout",
        )
    Path(table.path, "year=2000").rename(tmp_path / "lost")
    assert table.recover() == "shout"
    assert to_sorted_tuples(table.read()) == [(1, 2000, "A"), *ROWS[1:]]


def test_rewrite_cleans_up_staged_files_on_success_and_failure(lake, table, notes):
    table.rewrite([(2000,)], table.read([(2000,)]))
    with pytest.raises(TableError):
        table.rewrite([(2000,)], notes(*ROWS), expect={})
    assert list_parquet_files(Path(lake.root, "_pending")) == set()


def test_append_once_is_idempotent_after_crash_between_partitions(table, notes):
    with crash_at(
        files, "move_files", lambda spark, source, target: target.endswith("year=2001")
    ):
        table.append_once(notes(*ROWS), "batch 1")
    for _ in range(2):
        table.append_once(notes(*ROWS), "batch 1")
    assert to_sorted_tuples(table.read().groupBy("id").count()) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_recover_does_not_reapply_completed_rewrite(table, notes):
    table.rewrite([(2000,)], notes((1, 2000, "old")))
    table.overwrite(notes(ROWS[0]))
    table.recover()
    assert to_sorted_tuples(table.read()) == ROWS


def test_compaction_preserves_duplicates_and_splits_large_partitions(
    spark, lake, notes
):
    table = ParquetTable(spark, lake.root, NOTES, rows_per_file=50)
    table.append(notes(ROWS[1]))
    for _ in range(4):
        table.append(notes(*[ROWS[0]] * 25, ROWS[2]))
    rows_before = to_sorted_tuples(table.read())
    assert set(compact(table)) == {(2000,), (None,)}
    assert to_sorted_tuples(table.read()) == rows_before
    assert to_sorted_tuples(get_partition_file_stats(table)) == [
        (2000, 100, 2),
        (2001, 1, 1),
        (None, 4, 1),
    ]
    assert compact(table) == []


def test_compaction_preserves_columns_not_in_spec(spark, lake, table):
    table_with_author = lake.table(NOTES_WITH_AUTHOR)
    table_with_author.append(
        make_df(spark, [(4, 2000, "d", "Sam")], NOTES_WITH_AUTHOR.schema)
    )
    assert compact(table) == [(2000,)]
    assert to_sorted_tuples(table_with_author.read([(2000,)])) == [
        (1, 2000, "a", None),
        (4, 2000, "d", "Sam"),
    ]


def test_require_columns_rejects_schema_mismatch(lake, table):
    table.require_columns()
    with pytest.raises(TableError, match="author"):
        lake.table(NOTES_WITH_AUTHOR).require_columns()


def test_old_versions_stay_readable_and_uncommitted_versions_are_hidden(
    spark, lake, notes
):
    table = VersionedTable(spark, lake.root, UNPARTITIONED_NOTES)
    table.publish(notes(ROWS[0]))
    with crash_at(files, "write_note"):
        table.publish(notes(ROWS[1]))
    assert to_sorted_tuples(table.read()) == [ROWS[0]]
    table.publish(notes(ROWS[2]))
    assert (
        table.versions(),
        to_sorted_tuples(table.read(1)),
        to_sorted_tuples(table.read()),
    ) == ([1, 3], [ROWS[0]], [ROWS[2]])
    with pytest.raises(LookupError):
        table.read(2)


def test_registering_twice_and_dropping_database_leave_files_unchanged(
    spark, lake, table
):
    files_before = list_parquet_files(lake.root)
    database_name = make_unique_name("notes")
    for _ in range(2):
        database = lake.register(database_name, (NOTES,))
    assert (
        to_sorted_tuples(
            spark.table(database.qualified("notes")).select(*NOTES.schema.names)
        )
        == ROWS
    )
    spark.sql(f"DROP DATABASE {database_name} CASCADE")
    assert list_parquet_files(lake.root) == files_before


def test_register_supports_relative_path_with_space_and_quote(spark, notes, tmp_path):
    lake = Lake(spark, relpath(tmp_path / "Sam's lake"))
    lake.table(NOTES).overwrite(notes(*ROWS))
    database = lake.register(make_unique_name("notes"), (NOTES,))
    assert (
        to_sorted_tuples(
            spark.table(database.qualified("notes")).select(*NOTES.schema.names)
        )
        == ROWS
    )


def test_refresh_adds_partitions_and_columns_and_keeps_missing_partitions_registered(
    spark, lake, table, tmp_path, caplog
):
    database = lake.register(make_unique_name("notes"), (NOTES,))
    lake.table(NOTES_WITH_AUTHOR).append(
        make_df(spark, [(4, 2002, "d", "Sam")], NOTES_WITH_AUTHOR.schema)
    )
    Path(table.path, "year=2000").rename(tmp_path / "lost")

    first_refresh = database.refresh(table)
    assert (first_refresh.added, first_refresh.missing, first_refresh.new_columns) == (
        {(2002,)},
        {(2000,)},
        ["author"],
    )
    assert "year=2000" in caplog.text
    assert to_sorted_tuples(
        spark.table(database.qualified("notes")).select("id", "author")
    ) == [(2, None), (3, None), (4, "Sam")]

    second_refresh = database.refresh(table)
    assert (
        second_refresh.added,
        second_refresh.missing,
        second_refresh.new_columns,
    ) == (set(), {(2000,)}, [])


def test_refresh_and_count_reports_rows_visible_to_sql(spark, lake, table, tmp_path):
    database = lake.register(make_unique_name("notes"), (NOTES,))
    lake.table(NOTES_WITH_AUTHOR).append(
        make_df(
            spark,
            [(4, 2002, "d", "Sam"), (5, 2002, "e", None)],
            NOTES_WITH_AUTHOR.schema,
        )
    )
    Path(table.path, "year=2000").rename(tmp_path / "lost")
    assert to_sorted_tuples(refresh_and_count(database, table, "author", "mood")) == [
        (2000, "missing", 0, 0, 0),
        (2001, "kept", 1, 0, 0),
        (2002, "added", 2, 1, 0),
        (None, "kept", 1, 0, 0),
    ]
