"""Plain Parquet tables with Hive-style `column=value` partitioning, readable by any engine.

A table supports one writer at a time. Only partition metadata is collected to the driver; its size
grows with the date range, not with the row count.
"""

import json
import logging
import math
import secrets
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlake.parallel import run_concurrently
from playlake.sources import files
from playlake.sources.layout import deal, find_key_position
from playlake.sources.literals import create_literal_df
from playlake.sources.scratch import COMPACT_PARQUET_OPTIONS, make_scratch_path

log = logging.getLogger(__name__)

Partition = tuple[int | None, ...]

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 2_000_000

# Partitions below this row count are not worth a separate scan.
_SMALL_ROW_COUNT = 10_000


class TableError(RuntimeError):
    """Raised when a table is missing, lacks columns, or would lose rows in a rewrite. The table is left unchanged."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered schema, expected key and integer partition columns.

    `implied` pairs large derived columns, such as hashes, with an expression that normally reproduces their value
    from the other columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    implied: tuple[tuple[str, Callable[[], Column]], ...] = ()

    def folder(self, partition: Partition) -> str:
        """Return the partition's path relative to the table, such as `year=2026/month=9`."""
        values = (
            NULL_PARTITION_VALUE if value is None else value for value in partition
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching the rows in any of `partitions`."""
        return find_key_position(self.partition_by, partitions) > 0

    def placed_in(self, partition: Partition, df: DataFrame) -> DataFrame:
        """Set the partition columns to literals, so that tasks do not sort all their rows before writing."""
        values = zip(self.partition_by, partition)
        return df.withColumns(
            {
                name: F.lit(value).cast(self.schema[name].dataType)
                for name, value in values
            }
        )

    def rows_per_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of `df` in each table partition, omitting empty partitions."""
        counts = df.groupBy(*self.partition_by).count().collect()
        return {tuple(partition): count for *partition, count in counts if count}

    def packed(self, df: DataFrame) -> DataFrame:
        """Reduce shuffle size by nulling `implied` values that can be recomputed. Wrap the others in an array."""
        packed_cols = {
            name: F.when(F.col(name) == derive(), None).otherwise(F.array(name))
            for name, derive in self.implied
        }
        return df.withColumns(packed_cols)

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Restore the `implied` columns encoded by `packed`."""
        restored_cols = {
            name: F.when(F.isnull(name), derive()).otherwise(F.col(name)[0])
            for name, derive in self.implied
        }
        return df.withColumns(restored_cols)


def parse_partition_path(partition_path: str) -> Partition:
    """Parse a relative partition path into its values. This is the inverse of `TableSpec.folder`."""
    values = (segment.partition("=")[2] for segment in partition_path.split("/"))
    return tuple(
        None if value == NULL_PARTITION_VALUE else int(value) for value in values
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table defined by `spec` and stored at `<root>/<spec.name>`."""

    spark: SparkSession
    root: str
    spec: TableSpec
    rows_per_file: int = ROWS_PER_FILE

    @property
    def path(self) -> str:
        return files.join_path(self.root, self.spec.name)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table in declared column order, or return an empty DataFrame if nothing has been written.

        If `partitions` is given, other partition directories are neither listed nor read.
        """
        paths = self._existing_folders(partitions)
        if not paths:
            return create_literal_df(self.spark, [], self.spec.schema)
        stored_df = (
            self.spark.read.schema(self.spec.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return stored_df.select(*self.spec.schema.names)

    def as_stored(self) -> "ParquetTable":
        """Return a copy whose schema includes the extra columns found in any file, so that a rewrite keeps them."""
        declared_cols = {name.lower() for name in self.spec.schema.names}
        extra_fields = [
            field
            for field in self._file_schema(None, every_file=True)
            if field.name.lower() not in declared_cols
        ]
        return replace(
            self,
            spec=replace(
                self.spec, schema=StructType([*self.spec.schema, *extra_fields])
            ),
        )

    def require_columns(self) -> None:
        """Recover the table, and raise `TableError` if its stored columns differ from the declared ones.

        Missing key columns would read as null and make every stored row look new, and undeclared columns
        would be lost in a rewrite. Only one file is checked; the rest are assumed to share its schema.
        """
        self.recover()
        sample_partitions = list(self.partitions())[:1] or None
        declared_cols = set(self.spec.schema.names)
        stored_cols = set(self._file_schema(sample_partitions, every_file=False).names)
        if stored_cols and stored_cols != declared_cols:
            missing_cols = sorted(declared_cols - stored_cols)
            extra_cols = sorted(stored_cols - declared_cols)
            raise TableError(
                f"{self.path} does not suit this job: it lacks {missing_cols} and has in addition {extra_cols}"
            )

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory in storage."""
        partition_paths = [()]
        for column in self.spec.partition_by:
            partition_paths = [
                (*parents, name)
                for parents in partition_paths
                for name in files.list_subfolders(
                    self.spark, files.join_path(self.path, *parents)
                )
                if name.startswith(f"{column}=")
            ]
        return {
            parse_partition_path("/".join(segments))
            for segments in partition_paths
            if segments
        }

    def overwrite(self, df: DataFrame, max_files: int | None = None) -> None:
        """Overwrite the partitions present in `df`, or the entire table if it is unpartitioned.

        Small partitions get about one file and large ones are split across tasks, unless `max_files`
        limits the files per partition. Use `rewrite` instead if `df` is derived from this table.
        """
        self.recover()
        df = df.select(*self.spec.schema.names)
        # Use a shuffle because `coalesce` would also reduce upstream parallelism.
        self._replace(df.repartition(max_files) if max_files else self._balanced(df))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        self.recover()
        writer = self._writer(self._balanced(df.select(*self.spec.schema.names)))
        # With the default attempt ID, this commit would also publish files left behind by a killed append.
        attempt_id = secrets.randbelow(2**31)
        writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
            "append"
        ).parquet(self.path)

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        *,
        expect: Mapping[Partition, int] | None = None,
        label: str | None = None,
    ) -> None:
        """Replace the contents of `partitions` with `df`, which may be derived from this table.

        The data is first written to a staging directory and validated against the row counts in `expect`. A failure
        up to that point leaves the table unchanged; once the intent is recorded, `recover` can finish the commit.
        """
        with self._preparing(label) as (staging_dir, intent):
            writer = self._writer(df.select(*self.spec.schema.names)).options(
                **COMPACT_PARQUET_OPTIONS
            )
            writer.parquet(staging_dir, mode="append")
            row_counts = self.spec.rows_per_partition(self._prepared_rows(staging_dir))
            if expect is not None and row_counts != dict(expect):
                raise TableError(
                    f"{self.spec.name}: expected rows {dict(expect)}, prepared {row_counts}"
                )
            intent["sizes"] = [
                [partition, row_counts.get(partition, 0)]
                for partition in {*partitions, *row_counts}
            ]

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append `df` unless the latest commit has the same `label`, making micro-batch replays idempotent.

        Files are written to a staging directory in their final layout and published by renaming.
        """
        if self.recover() != label:
            with self._preparing(label) as (staging_dir, _):
                self._writer(
                    self._balanced(df.select(*self.spec.schema.names))
                ).parquet(staging_dir, mode="append")

    def recover(self) -> str | None:
        """Complete an interrupted `rewrite` or `append_once`, and return the latest commit label, if any.

        Jobs that modify the table call this before reading it.
        """
        intent_json = files.read_small_file(self.spark, self._pending("intent.json"))
        if not intent_json.endswith("}"):
            return None
        intent = json.loads(intent_json)
        if (
            files.read_small_file(self.spark, self._pending("published"))
            != intent["id"]
        ):
            self._publish(intent)
            log.warning(
                "completed a stopped change of %s; %s can be removed",
                self.path,
                self._pending(intent["id"]),
            )
        return intent["label"]

    def files_needed(self, row_count: int) -> int:
        return math.ceil(row_count / self.rows_per_file)

    def _existing_folders(self, partitions: Collection[Partition] | None) -> list[str]:
        subpaths = (
            [""] if partitions is None else sorted(map(self.spec.folder, partitions))
        )
        paths = [files.join_path(self.path, subpath) for subpath in subpaths]
        return [path for path in paths if files.exists(self.spark, path)]

    def _file_schema(
        self, partitions: Collection[Partition] | None, every_file: bool
    ) -> StructType:
        if not self.read(partitions).inputFiles():
            return StructType()
        reader = self.spark.read.options(basePath=self.path, mergeSchema=every_file)
        return reader.parquet(*self._existing_folders(partitions)).schema

    @contextmanager
    def _preparing(self, label: str | None) -> Iterator[tuple[str, dict]]:
        """Yield a new staging directory and a commit intent. On success, record the intent, publish and clean up."""
        previous_label = self.recover()
        temp_dirs = files.TempFolderManager(self.spark, self._pending())
        staging_dir = temp_dirs.make("rows")
        intent = {
            "id": staging_dir.rpartition("/")[2],
            "label": label or previous_label,
        }
        try:
            yield staging_dir, intent
        except Exception:
            temp_dirs.release(staging_dir)
            raise
        files.write_note(self.spark, self._pending("intent.json"), json.dumps(intent))
        self._publish(intent)
        temp_dirs.release(staging_dir)

    def _publish(self, intent: dict) -> None:
        staging_dir = self._pending(intent["id"])
        if "sizes" in intent:
            self._replace_from(
                staging_dir,
                {tuple(partition): count for partition, count in intent["sizes"]},
            )
        else:
            files.move_files(self.spark, staging_dir, self.path)
        files.write_note(self.spark, self._pending("published"), intent["id"])

    def _replace_from(
        self, staging_dir: str, row_counts: Mapping[Partition, int]
    ) -> None:
        nonzero_counts = {
            partition: count for partition, count in row_counts.items() if count
        }
        if nonzero_counts:
            output_dfs = self._one_task_per_file(
                self._prepared_rows(staging_dir), nonzero_counts
            )
            for batch in batched(
                output_dfs, self.spark.sparkContext.defaultParallelism
            ):
                run_concurrently(
                    self.spark, *(partial(self._replace, df) for df in batch)
                )
        empty_df = create_literal_df(self.spark, [], self.spec.schema).drop(
            *self.spec.partition_by
        )
        for empty_partition in row_counts.keys() - nonzero_counts.keys():
            empty_df.write.mode("overwrite").parquet(
                files.join_path(self.path, self.spec.folder(empty_partition))
            )

    def _one_task_per_file(
        self, staged_df: DataFrame, row_counts: Mapping[Partition, int]
    ) -> list[DataFrame]:
        """Split `staged_df` into DataFrames that cover disjoint table partitions and can be written separately.

        The input splits of a large partition are coalesced on read. Only the remaining partitions are shuffled.
        """
        output_dfs, remaining = [], {}
        for partition, count in row_counts.items():
            num_files = self.files_needed(count)
            if count >= _SMALL_ROW_COUNT:
                partition_df = staged_df.filter(self.spec.within([partition]))
                if num_files == 1 or partition_df.rdd.getNumPartitions() >= num_files:
                    output_dfs.append(
                        self.spec.placed_in(partition, partition_df.coalesce(num_files))
                    )
                    continue
            remaining[partition] = num_files
        if remaining:
            # Salt on file path and row index, which distinguish duplicate rows and are stable across task retries.
            salt = F.hash("_metadata.file_path", "_metadata.row_index")
            output_dfs.append(
                deal(
                    staged_df.filter(self.spec.within(remaining)),
                    self.spec.partition_by,
                    remaining,
                    salt,
                )
            )
        return output_dfs

    def _balanced(self, df: DataFrame) -> DataFrame:
        return self.spec.unpacked(
            self.spec.packed(df).hint("rebalance", *self.spec.partition_by)
        )

    def _replace(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("compression", "zstd").partitionBy(
            list(self.spec.partition_by)
        )

    def _pending(self, *parts: str) -> str:
        return files.join_path(self.root, "_pending", self.spec.name, *parts)

    def _prepared_rows(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(staging_dir)


def create_scratch_table(spec: TableSpec, df: DataFrame) -> ParquetTable:
    """Write `df` to a new table in the shared scratch directory."""
    table = ParquetTable(
        df.sparkSession, make_scratch_path(df.sparkSession, spec.name), spec
    )
    table.overwrite(df)
    return table
