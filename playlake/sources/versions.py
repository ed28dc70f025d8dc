"""A versioned table whose earlier snapshots remain readable."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from playlake.sources import files
from playlake.sources.tables import ParquetTable, TableSpec

_VERSION_PREFIX = "version="
_PUBLISH_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class VersionedTable:
    """Full table snapshots in numbered directories. A version becomes visible once its marker file is written."""

    spark: SparkSession
    root: str
    spec: TableSpec

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return [
            version
            for version in self._started()
            if files.exists(self.spark, self._marker(version))
        ]

    def publish(self, df: DataFrame) -> int:
        """Write `df` as a new version and return its number. Numbers of incomplete versions are not reused."""
        version = max(self._started(), default=0) + 1
        self._edition(version).overwrite(df)
        files.write_note(self.spark, self._marker(version), "")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given `version`, defaulting to the latest published one."""
        published = self.versions()
        version = max(published, default=None) if version is None else version
        if version not in published:
            raise LookupError(
                f"{self.spec.name} has no published version {version}; it has {published}"
            )
        return self._edition(version).read()

    def _started(self) -> list[int]:
        dir_names = files.list_subfolders(
            self.spark, files.join_path(self.root, self.spec.name)
        )
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in dir_names
            if name.startswith(_VERSION_PREFIX)
        )

    def _edition(self, version: int) -> ParquetTable:
        table_dir = files.join_path(self.root, self.spec.name)
        return ParquetTable(
            self.spark,
            table_dir,
            replace(self.spec, name=f"{_VERSION_PREFIX}{version}"),
        )

    def _marker(self, version: int) -> str:
        return files.join_path(self._edition(version).path, _PUBLISH_MARKER)
