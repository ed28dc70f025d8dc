"""Persistent index storage: Parquet tables plus versioned manifests that list the current tables.

An update writes new tables and then commits the next manifest. A failure before the commit leaves the index
unchanged. Concurrent writers are not supported.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.files import (
    TempFolderManager,
    join_path,
    read_small_file,
    list_subfolders,
    write_note,
)
from playlake.sources.scratch import COMPACT_PARQUET_OPTIONS

_MANIFESTS = "manifests"


class IndexStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = TempFolderManager(spark, path)

    def load(self) -> dict:
        """Return the latest fully written manifest, or an empty dict for a new index."""
        for version in reversed(self._numbers()):
            text = read_small_file(self.spark, self._manifest(version))
            if text.endswith("\n"):
                return json.loads(text)
        return {}

    def commit(self, manifest: dict, *superseded: str) -> None:
        """Commit `manifest` as the current version and delete any `superseded` tables written by this instance."""
        write_note(
            self.spark,
            self._manifest(f"{len(self._numbers()):09d}"),
            json.dumps(manifest) + "\n",
        )
        self._own.release(*(join_path(self.path, name) for name in superseded))

    def write(self, df: DataFrame, purpose: str) -> str:
        """Write `df` as a new table and return its name."""
        path = self._own.make(purpose)
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode="append")
        return path.rpartition("/")[2]

    def read(self, schema: str, *table_names: str) -> DataFrame:
        """Read the given tables into one DataFrame, which is empty if no tables are given."""
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.path, name) for name in table_names)
        )

    def tables_besides(self, excluded_tables: set[str]) -> list[str]:
        """Return the paths of all stored tables not in `excluded_tables`."""
        other_tables = (
            set(list_subfolders(self.spark, self.path)) - excluded_tables - {_MANIFESTS}
        )
        return [join_path(self.path, name) for name in sorted(other_tables)]

    def _numbers(self) -> list[str]:
        return list_subfolders(self.spark, join_path(self.path, _MANIFESTS))

    def _manifest(self, version: str) -> str:
        return join_path(self.path, _MANIFESTS, version, "manifest.json")
