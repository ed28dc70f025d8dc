"""Compare two stored lakes row by row to verify that two builds match or to report their differences."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.model.specs import STAR_TABLES
from playlake.operators.joins import lookup
from playlake.sources.schemas import TIMESTAMP
from playlake.sources.tables import ParquetTable, TableSpec

_ROW_COUNT_COLUMNS = ("left_rows", "right_rows")


def compare_lakes(spark: SparkSession, left_root: str, right_root: str) -> DataFrame:
    """Run `find_mismatched_keys` on all five tables. Nothing is written, and missing tables are treated as empty."""
    tables = (
        (
            spec,
            *(
                ParquetTable(spark, root, spec).read()
                for root in (left_root, right_root)
            ),
        )
        for spec in STAR_TABLES
    )
    return reduce(
        DataFrame.unionByName, (find_mismatched_keys(*table) for table in tables)
    )


def find_mismatched_keys(
    spec: TableSpec, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return one row per key, including null, whose rows differ in values or multiplicity between the two sides.

    The output has `table_name`, `row_key` (the key as a string), `left_rows`, `right_rows` and `differing_columns`.
    The last lists the columns whose distinct values differ for the key, and is null if one side lacks the key.
    """
    (key,) = spec.key
    value_columns = sorted(set(spec.schema.names) - {key})
    sum_exprs = [F.sum(side).alias(side) for side in _ROW_COUNT_COLUMNS]
    tagged_dfs = (
        df.withColumns(dict(zip(_ROW_COUNT_COLUMNS, map(F.lit, flags))))
        for df, flags in ((left, (1, 0)), (right, (0, 1)))
    )
    row_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(key, *value_columns)
        .agg(*sum_exprs)
    )
    mismatched_keys = (
        row_counts.filter(F.col("left_rows") != F.col("right_rows"))
        .select(key)
        .distinct()
    )

    # Aggregate per value so that a skewed key with many distinct rows is never collected in a single task.
    column_values = F.array(
        *(
            F.struct(
                F.lit(name).alias("column"), _cast_to_string(spec, name).alias("value")
            )
            for name in value_columns
        )
    )
    is_unmatched = (F.col("left_rows") == 0) | (F.col("right_rows") == 0)
    key_diffs = (
        lookup(row_counts, mismatched_keys, [key], "semi", nulls_match=True)
        .select(
            _cast_to_string(spec, key).alias("row_key"),
            F.inline(column_values),
            *_ROW_COUNT_COLUMNS,
        )
        .groupBy("row_key", "column", "value")
        .agg(*sum_exprs)
        .groupBy("row_key")
        .agg(
            *(
                F.sum(F.when(F.col("column") == value_columns[0], F.col(side))).alias(
                    side
                )
                for side in _ROW_COUNT_COLUMNS
            ),
            F.collect_set(F.when(is_unmatched, F.col("column"))).alias("columns"),
        )
    )
    differing_columns = F.when(
        ~is_unmatched, F.array_join(F.sort_array("columns"), ",")
    ).alias("differing_columns")
    return key_diffs.select(
        F.lit(spec.name).alias("table_name"),
        "row_key",
        *_ROW_COUNT_COLUMNS,
        differing_columns,
    )


def _cast_to_string(spec: TableSpec, name: str) -> Column:
    return (
        F.unix_millis(name) if spec.schema[name].dataType == TIMESTAMP else F.col(name)
    ).cast("string")
