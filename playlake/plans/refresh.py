"""Refresh a registered table after a load and report the partitions and row counts visible to SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.operators.joins import lookup
from playlake.sources.literals import create_literal_df
from playlake.sources.schemas import TEXT, columns
from playlake.sources.sql_catalog import Database
from playlake.sources.tables import ParquetTable


def refresh_and_count(
    database: Database, table: ParquetTable, *expected_columns: str
) -> DataFrame:
    """Refresh a partitioned table and return each listed partition with its `state` and `row_count`.

    The state is 'added', 'kept' or 'missing'. For each of `expected_columns`, `rows_with_<column>` is the
    non-null count. Counts are queried through the catalog after the refresh, and are zero for missing
    partitions and for columns not yet present in any file.
    """
    spec, spark = table.spec, table.spark
    refresh_result = database.refresh(table)
    partitions_by_state = {
        "added": refresh_result.added,
        "kept": refresh_result.kept,
        "missing": refresh_result.missing,
    }
    partitions_df = create_literal_df(
        spark,
        [
            (*partition, state)
            for state, partitions in partitions_by_state.items()
            for partition in partitions
        ],
        columns(
            StructType([spec.schema[name] for name in spec.partition_by]), state=TEXT
        ),
    )
    table_df = spark.table(database.qualified(spec.name))
    table_df = table_df.withColumns(
        {name: F.lit(None) for name in expected_columns if name not in table_df.columns}
    )
    count_exprs = {
        "row_count": F.count("*"),
        **{f"rows_with_{name}": F.count(name) for name in expected_columns},
    }
    counts_df = table_df.groupBy(*spec.partition_by).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return lookup(partitions_df, counts_df, spec.partition_by, nulls_match=True).fillna(
        0, list(count_exprs)
    )
