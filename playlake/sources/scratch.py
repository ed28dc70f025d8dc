"""Materialize intermediate results so that they survive executor loss.

Everything is written to the shared scratch directory set by `spark.checkpoint.dir`. Returned DataFrames
read from it lazily, so cleanup of their files is left to that directory's retention policy.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlake.sources.files import TempFolderManager, join_path, make_unique_name

# A callable that materializes a DataFrame for reuse: `checkpoint`, `stage` or a `StagingArea`.
Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit reader and writer memory use, even when individual values are several megabytes.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 4,
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, and use it as the checkpoint directory if none is set.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="playlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch directory."""
    return join_path(get_scratch_root(spark), make_unique_name(prefix))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the scratch directory so that downstream steps can reuse the result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that downstream steps get column pruning and accurate size statistics.

    Iterative self-joins need this: a checkpoint inherits its plan's size estimate,
    which would be squared on every iteration.
    """
    return _materialize_as_parquet(rows, make_scratch_path(rows.sparkSession, "stage"))


class StagingArea:
    """A callable like `stage` that tracks its outputs, so each can be deleted once it is no longer needed."""

    def __init__(self, spark: SparkSession):
        self._folders = TempFolderManager(spark, get_scratch_root(spark))
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, rows: DataFrame) -> DataFrame:
        path = self._folders.make("stage")
        staged_df = _materialize_as_parquet(rows, path)
        self._paths[staged_df] = path
        return staged_df

    def folder(self, prefix: str) -> str:
        """Create an empty directory for other temporary files. It is also deleted by `release_all`."""
        return self._folders.make(prefix)

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Stage `rows` for the current iteration, then delete the files backing `previous_df`."""
        staged_df = self(rows)
        self.release(previous_df)
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete the files backing `staged_dfs`, ignoring any DataFrame that was not staged here."""
        self._folders.release(
            *(self._paths.pop(df) for df in staged_dfs if df in self._paths)
        )

    def release_all(self) -> None:
        self._folders.release_all()


@contextmanager
def staging(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a `StagingArea` whose files are deleted on exit."""
    staging_area = StagingArea(spark)
    try:
        yield staging_area
    finally:
        staging_area.release_all()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a job ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
