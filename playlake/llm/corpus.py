"""Input loading and normalization shared by all operators.

A documents table needs a `doc_id` column of any sortable type and a `text` column. Other columns are ignored, so
their names cannot cause collisions; if a column name is duplicated, the first is used. Null text is treated as
empty, and invalid UTF-8 is replaced with U+FFFD. Every row is a separate document, even if its id is null or not
unique: a repeated row is treated like any other duplicate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playlake.operators.joins import broadcast_if_small, salted_lookup
from playlake.sources.files import join_path, size_in_bytes
from playlake.sources.scratch import stage

# Below this many bytes per core, a table is too small for Spark to partition well.
_SMALL_BYTES_PER_CORE = 3 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table. Repartition one of a few megabytes across all cores, since compute dominates I/O."""
    documents_df = read_table(spark, data_dir, "documents")
    size_bytes = size_in_bytes(spark, join_path(data_dir, "documents.parquet"))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents_df.repartition(num_cores)
        if 1 < size_bytes / _SMALL_BYTES_PER_CORE < num_cores
        else documents_df
    )


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns by position, so that other column names cannot make them ambiguous."""
    return _rename_by_position(df).select(
        *(_positional_column(df, name).alias(name) for name in names)
    )


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def texts(documents_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and sanitized, non-null `text` of every row."""
    return select_columns(documents_df, "doc_id", "text").withColumn(
        "text", sanitize_text("text")
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique long `key` that follows ascending doc_id order, nulls last."""

    rows: DataFrame
    columns: tuple[str, ...]
    ids_are_keys: bool

    @classmethod
    def of(cls, documents_df: DataFrame) -> "Corpus":
        """Build a corpus. Use unique, non-null integer ids as keys; otherwise stage a sorted copy with surrogate keys."""
        doc_id = _positional_column(documents_df, "doc_id")
        text = sanitize_text(_positional_column(documents_df, "text"))
        df = _rename_by_position(documents_df)
        if ids_are_keys := _are_unique_non_null(df.select(doc_id.alias("id"))):
            df = df.withColumn("key", doc_id.cast("bigint"))
        else:
            # Also sort by source partition to avoid skew: heavily duplicated rows can then span several partitions.
            sort_keys = doc_id.asc_nulls_last(), F.xxhash64(text), "key"
            sorted_df = df.withColumn("key", F.spark_partition_id()).orderBy(*sort_keys)
            df = stage(sorted_df.withColumn("key", F.monotonically_increasing_id()))
        return cls(
            df.withColumns({"doc_id": doc_id, "text": text}),
            tuple(documents_df.columns),
            ids_are_keys,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def ids(self) -> DataFrame:
        return self.rows.select("key", "doc_id")

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("key", "text")

    def with_ids(self, results_df: DataFrame, **key_cols: str) -> DataFrame:
        """Map keys back to doc_ids, adding one column for each `output_col=key_col` argument.

        `results_df` must be materialized and have a `key` column.
        """
        for output_col, key_col in key_cols.items():
            if self.ids_are_keys:
                results_df = results_df.withColumn(
                    output_col, F.col(key_col).cast(self.rows.schema["doc_id"].dataType)
                )
            else:
                results_df = salted_lookup(
                    results_df,
                    self.ids.toDF(key_col, output_col),
                    [key_col],
                    by=["key"],
                )
        return results_df

    def without(self, rejected_df: DataFrame) -> DataFrame:
        """Return the original documents, excluding those whose `key` is in `rejected_df`."""
        retained_df = self.rows.join(
            broadcast_if_small(stage(rejected_df.select("key"))), "key", "anti"
        )
        return retained_df.drop("key", "doc_id", "text").toDF(*self.columns)


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def _positional_column(rows: DataFrame, name: str) -> Column:
    if name not in rows.columns:
        raise ValueError(f"no column {name!r} among {rows.columns}")
    return F.col(f"_{rows.columns.index(name)}")


def _are_unique_non_null(ids_df: DataFrame) -> bool:
    if not isinstance(ids_df.schema["id"].dataType, IntegralType):
        return False
    return ids_df.agg(F.count_distinct("id") == F.count("*")).first()[0]
