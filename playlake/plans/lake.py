"""The curated zone: five Parquet tables and a quarantine under a common root path."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null
from playlake.model.songs import build_track_lookup
from playlake.model.specs import ARTISTS, SONGS, STAR_TABLES
from playlake.operators.joins import broadcast_if_small
from playlake.sources.files import join_path, exists
from playlake.sources.literals import create_literal_df
from playlake.sources.quarantine import Quarantine, get_log_quarantine
from playlake.sources.schemas import TEXT, columns
from playlake.sources.scratch import checkpoint, make_scratch_path
from playlake.sources.sql_catalog import Database, TempViews
from playlake.sources.tables import ParquetTable, TableError, TableSpec

_QUARANTINE = TableSpec("quarantine", columns(line=TEXT))


def count_partition_rows(tables: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Return `row_count` by `table_name`, `year` and `month`. Partition columns a table does not use are null."""

    def select_partition_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
        partition_cols = [
            name if name in spec.partition_by else F.lit(None).cast("int").alias(name)
            for name in MONTH_COLUMNS
        ]
        return df.select(F.lit(spec.name).alias("table_name"), *partition_cols)

    combined_df = reduce(
        DataFrame.unionByName,
        (select_partition_columns(spec, df) for spec, df in tables),
    )
    return combined_df.groupBy("table_name", *MONTH_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def compare_partition_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combine two `count_partition_rows` results into `rows_before` and `rows_after`, with 0 for missing partitions."""
    snapshots = {"rows_before": before, "rows_after": after}
    before_counts, after_counts = (
        df.withColumnRenamed("row_count", name) for name, df in snapshots.items()
    )
    return (
        before_counts.unionByName(after_counts, allowMissingColumns=True)
        .groupBy("table_name", *MONTH_COLUMNS)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in snapshots))
    )


@dataclass(frozen=True)
class Lake:
    """The tables stored under `root`, a directory or URI."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "lake"))

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the table for `spec`, whether or not it has been written yet."""
        return ParquetTable(self.spark, self.root, spec)

    def existing(self, spec: TableSpec) -> ParquetTable:
        """Return the table for `spec`, raising `TableError` if it is missing. Use this to catch a wrong root path."""
        table = self.table(spec)
        if not exists(self.spark, table.path):
            raise TableError(f"{table.path} does not exist; build the lake first")
        return table

    @property
    def quarantine(self) -> Quarantine:
        return get_log_quarantine(self.spark, self.root)

    def tracks(self) -> DataFrame:
        """Materialize the track lookup from the stored songs and artists, with a broadcast hint if it is small."""
        tracks = build_track_lookup(
            self.existing(SONGS).read(), self.existing(ARTISTS).read()
        )
        return broadcast_if_small(checkpoint(tracks))

    def database(self, name: str) -> Database:
        """Return the SQL database `name`, creating it if it does not exist."""
        database = Database(self.spark, name)
        # Dropping a database deletes its location, so the location must not be the lake root.
        database.create(join_path(self.root, "_database"))
        return database

    def register(
        self, name: str, specs: tuple[TableSpec, ...] = STAR_TABLES
    ) -> Database:
        """Register the tables in the SQL database `name`, excluding the quarantine."""
        database = self.database(name)
        for spec in specs:
            database.register(self.table(spec))
        return database

    def refresh(self, name: str) -> Database:
        """Refresh the five stored tables in the database `name`, registering any that are not registered yet."""
        database = self.database(name)
        for table in map(self.existing, STAR_TABLES):
            if database.has(table):
                database.refresh(table)
            else:
                database.register(table.as_stored())
        return database

    def views(self) -> TempViews:
        """Register the five stored tables as temporary views under their unqualified names."""
        for spec in STAR_TABLES:
            self.existing(spec).read().createOrReplaceTempView(spec.name)
        return TempViews(self.spark)

    def inventory(self) -> DataFrame:
        """Return the current row count of each partition of the five tables."""
        return count_partition_rows(
            (spec, self.table(spec).read()) for spec in STAR_TABLES
        )

    def totals(self) -> DataFrame:
        """Return `stored_rows` and `stored_partitions` for each table and the quarantine, with zeros if empty."""
        table_names = create_literal_df(
            self.spark,
            [(spec.name,) for spec in (*STAR_TABLES, _QUARANTINE)],
            columns(table_name=TEXT),
        )
        row_counts = self.inventory().unionByName(
            count_partition_rows([(_QUARANTINE, self.quarantine.read())])
        )
        is_partitioned = F.col("table_name").isin(
            [spec.name for spec in STAR_TABLES if spec.partition_by]
        )
        return (
            table_names.unionByName(row_counts, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                F.zeroifnull(F.sum("row_count")).alias("stored_rows"),
                F.count_if(is_partitioned & all_not_null("row_count")).alias(
                    "stored_partitions"
                ),
            )
        )
