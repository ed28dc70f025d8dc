"""Idempotent append and upsert operations for stored tables."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import all_of
from playlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    hash_keys,
    lookup,
    prefilter_by_keys,
    filter_by_key_hashes,
    size_aware_anti_join,
    without,
)
from playlake.parallel import run_concurrently
from playlake.sources.scratch import Materializer, checkpoint
from playlake.sources.tables import ParquetTable, Partition

INSERTED = "inserted"
MOVED = "moved"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Above this fraction of changed rows, it is worth shuffling the entire partition.
_HOT_PARTITION_FRACTION = 0.1


def find_new_rows(
    table: ParquetTable,
    source_df: DataFrame,
    materialize: Materializer = checkpoint,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows whose key is not in the table yet. `source_df` is computed once, by `materialize`.

    The key must determine the partition, since only partitions present in `source_df` are scanned.
    If the existing keys are small enough to broadcast, `source_df` is not shuffled.

    Pass `keys` if it is a cheaper source of every row's key and partition columns (duplicates are allowed).
    In that case only keys in existing partitions are materialized, and `source_df` is not evaluated here.
    """
    spec = table.spec
    table.recover()
    if keys is None:
        keys = source_df = materialize(source_df)
    else:
        existing_partitions = table.partitions() if spec.partition_by else [()]
        if not existing_partitions:
            return source_df
        keys = materialize(
            keys.filter(spec.within(existing_partitions)).select(
                *dict.fromkeys(spec.key + spec.partition_by)
            )
        )
    existing_keys = table.read(spec.rows_per_partition(keys)).select(*spec.key)
    return without(
        source_df,
        broadcast_if_small(
            checkpoint(prefilter_by_keys(existing_keys, keys, spec.key))
        ),
        spec.key,
    )


def append_new_rows(table: ParquetTable, source_df: DataFrame) -> Collection[Partition]:
    """Append the source rows whose key is not in the table yet, and return all partitions of `source_df`.

    `source_df` must be deduplicated and is read multiple times. As in `find_new_rows`, the key must
    determine the partition.
    """
    table.recover()
    partitions = table.spec.rows_per_partition(source_df)
    if partitions:
        table.append(
            without(
                source_df,
                prefilter_by_keys(table.read(partitions), source_df, table.spec.key),
                table.spec.key,
            )
        )
    return partitions


def replace_groups(
    table: ParquetTable, group_keys: DataFrame, source_df: DataFrame
) -> None:
    """Replace all rows matching `group_keys` with `source_df`. `group_keys` must include the partition columns."""
    table.recover()
    affected_partitions = table.spec.rows_per_partition(group_keys)
    if affected_partitions:
        retained_df = without(
            table.read(affected_partitions), group_keys, group_keys.columns
        )
        table.rewrite(
            affected_partitions,
            retained_df.unionByName(source_df.select(*retained_df.columns)),
        )


def differs(new: Column, old: Column) -> Column:
    """Return true if any value changed, using null-safe equality. This is the default update condition of `upsert`."""
    return ~new.eqNullSafe(old)


def upsert(
    table: ParquetTable,
    source_df: DataFrame,
    *,
    replaces: Callable[[Column, Column], Column] = differs,
    within: Collection[Partition] | None = None,
) -> DataFrame:
    """Insert source rows with new keys, and update existing rows where the `replaces` condition is true.

    `source_df` must have one row per key and is read multiple times. `replaces` receives the new and existing
    rows as structs. `within` limits the partitions scanned for existing keys (default: all); only changed
    partitions are rewritten. Return the changed keys with a `change_type` of inserted, moved or updated.
    """
    spec = table.spec
    table.recover()
    row_struct = F.struct(*spec.schema.names)
    new = F.col("new")
    old = F.col("old")
    target_df = prefilter_by_keys(table.read(within), source_df, spec.key).select(
        *spec.key, row_struct.alias("old")
    )
    joined_df = lookup(
        source_df.select(*spec.key, row_struct.alias("new")),
        target_df,
        spec.key,
        nulls_match=True,
    )
    changes = checkpoint(joined_df.filter(old.isNull() | replaces(new, old)))

    arriving = changes.select("new.*")
    leaving = changes.filter(old.isNotNull()).select("old.*")
    apply_row_changes(table, leaving, arriving)

    is_same_partition = all_of(
        new[name].eqNullSafe(old[name]) for name in spec.partition_by
    )
    change_type = (
        F.when(old.isNull(), INSERTED).when(is_same_partition, UPDATED).otherwise(MOVED)
    )
    return changes.select(*spec.key, change_type.alias("change_type"))


def apply_row_changes(
    table: ParquetTable,
    leaving: DataFrame,
    arriving: DataFrame,
    label: str | None = None,
) -> None:
    """Delete the rows in `leaving` and insert those in `arriving`, modifying only the affected partitions.

    Insert-only partitions are appended to. With a `label`, all affected partitions are rewritten in one recoverable step.
    """
    spec = table.spec
    table.recover()
    count_tasks = (partial(spec.rows_per_partition, df) for df in (leaving, arriving))
    delete_partitions, insert_partitions = map(
        set, run_concurrently(table.spark, *count_tasks)
    )
    rewrite_partitions = (
        delete_partitions | insert_partitions if label else delete_partitions
    )
    if rewrite_partitions:
        retained_df = size_aware_anti_join(
            table.read(rewrite_partitions), leaving, spec.key
        )
        table.rewrite(
            rewrite_partitions,
            retained_df.unionByName(arriving.filter(spec.within(rewrite_partitions))),
            label=label,
        )
    if insert_partitions - rewrite_partitions:
        table.append(arriving.filter(~spec.within(rewrite_partitions)))


def with_change_type(table: ParquetTable, changes: DataFrame) -> DataFrame:
    """Return the table's rows with a `change_type` column, based on the `changes` returned by `upsert`.

    If `changes` is too large to broadcast, heavily changed partitions are joined separately from the rest.
    """
    spec, target_df = table.spec, table.read()

    def join_changes(df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return lookup(df, changes_df, spec.key, nulls_match=True).fillna(
            UNCHANGED, "change_type"
        )

    if fits_broadcast(changes):
        return join_changes(target_df, F.broadcast(changes))
    if not spec.partition_by:
        return join_changes(target_df, changes)
    key_hashes = target_df.select(
        F.xxhash64(*spec.key).alias("_hash"), *spec.partition_by
    )
    changed_hashes = checkpoint(
        lookup(key_hashes, hash_keys(changes, spec.key, target_df), ["_hash"], "semi")
    )
    row_counts = spec.rows_per_partition(target_df)
    change_counts = spec.rows_per_partition(changed_hashes)
    hot_partitions = {
        partition
        for partition, count in change_counts.items()
        if count > _HOT_PARTITION_FRACTION * row_counts[partition]
    }
    sparse_changes = broadcast_if_small(
        checkpoint(
            filter_by_key_hashes(
                changes,
                changed_hashes.filter(~spec.within(hot_partitions))[["_hash"]],
                spec.key,
            )
        )
    )
    return join_changes(table.read(hot_partitions), changes).unionByName(
        join_changes(table.read(row_counts.keys() - hot_partitions), sparse_changes)
    )
