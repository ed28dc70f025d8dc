"""Register Parquet directories as external SQL tables and keep the catalog in sync with storage."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from playlake.sources.files import qualify_path
from playlake.sources.tables import ParquetTable, Partition, parse_partition_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Differences found between storage and the catalog. `missing` partitions are registered but have no directory."""

    added: set[Partition]
    kept: set[Partition]
    missing: set[Partition]
    new_columns: list[str]


@dataclass(frozen=True)
class TempViews:
    """The session's temporary views, which SQL resolves without a metastore."""

    spark: SparkSession

    def qualified(self, table_name: str) -> str:
        return _quote_identifier(table_name)


@dataclass(frozen=True)
class Database:
    """A database in the session's catalog. Its tables are external, so no data is copied."""

    spark: SparkSession
    name: str

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table_name)}"

    def create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} {self._location(location)}"
        )

    def has(self, table: ParquetTable) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table.spec.name))

    def register(self, table: ParquetTable) -> None:
        """Register `table` as an external table and discover its partitions. This is idempotent."""
        spec = table.spec
        qualified_name = self.qualified(table.spec.name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, spec.partition_by))})"
            if spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({_format_column_ddl(spec.schema)}) "
            f"USING parquet {partition_clause} {self._location(table.path)}"
        )
        self._discover(table)

    def refresh(self, table: ParquetTable) -> RefreshResult:
        """Add new partitions and columns to the catalog without rewriting any files.

        A partition missing from storage is logged but stays registered: it may be in the middle of a reload,
        and dropping it would hide the data loss.
        """
        qualified_name = self.qualified(table.spec.name)
        catalog_cols = {
            column.lower() for column in self.spark.table(qualified_name).columns
        }
        new_fields = [
            field
            for field in table.as_stored().spec.schema
            if field.name.lower() not in catalog_cols
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({_format_column_ddl(new_fields)})"
            )
        registered = self.partitions(table)
        stored = table.partitions()
        for partition in registered - stored:
            log.warning(
                "%s lists %s, but the folder is gone",
                qualified_name,
                table.spec.folder(partition),
            )
        self._discover(table)
        return RefreshResult(
            stored - registered,
            stored & registered,
            registered - stored,
            [field.name for field in new_fields],
        )

    def partitions(self, table: ParquetTable) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not table.spec.partition_by:
            return set()
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table.spec.name)}"
        ).collect()
        return {
            parse_partition_path(partition_path) for (partition_path,) in partition_rows
        }

    def _location(self, path: str) -> str:
        # SQL would resolve a relative path against the warehouse rather than the working directory.
        return f"LOCATION {_quote_string(qualify_path(self.spark, path))}"

    def _discover(self, table: ParquetTable) -> None:
        qualified_name = self.qualified(table.spec.name)
        if table.spec.partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(qualified_name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )
