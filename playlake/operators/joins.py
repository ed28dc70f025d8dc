"""Skew-resistant joins.

Catalogs and user tables grow with the log, so a side is broadcast only after a size check, either
against `get_broadcast_limit` or by adaptive query execution (AQE). Otherwise a shuffle join is used,
and the partitions of hot keys are split across many tasks.

AQE only splits skewed joins that read both sides directly from a shuffle and whose output partitioning
is not required downstream. A side that was just grouped by the join key, as a dimension usually is,
silently disables the optimization. Null-safe conditions shuffle on derived expressions that no
adjacent operator shares, so the joins below can always be split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.keys import all_of, all_not_null
from playlake.sources.scratch import checkpoint

JoinHint = Callable[[DataFrame], DataFrame]

# The session setting that limits the uncompressed size of a broadcast, and its default.
BROADCAST_LIMIT_KEY = "spark.playlake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Fixed overhead per value, excluding variable-length data: field slot, null bit and padding.
_BYTES_PER_VALUE = 16

# Salt only the most frequent keys, so the hot key list is always small enough to broadcast.
# Any other key accounts for less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT_BUCKET = 128
_MAX_SALT_BUCKETS = 4_096


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast join side."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed size of each row. Numeric arrays are the only supported nested type."""
    array_sizes = [
        8 * F.zeroifnull(F.array_size(name))
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(string_sizes + array_sizes, F.lit(_BYTES_PER_VALUE * len(rows.columns)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits the broadcast limit. Triggers a scan, so pass stored or checkpointed data."""
    return rows.agg(F.zeroifnull(F.sum(estimate_row_bytes(rows)))).first()[
        0
    ] <= get_broadcast_limit(rows.sparkSession)


def choose_join_hint(rows: DataFrame) -> JoinHint:
    """Measure `rows` once and return a hint function that a loop can reuse for any side of at most that size."""
    return F.broadcast if fits_broadcast(rows) else lambda df: df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if it fits the broadcast limit.

    AQE would make the same choice, but only after it has started shuffling the large side.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def has_broadcast_hint(rows: DataFrame) -> bool:
    """Return whether the last operation applied to `rows` was a broadcast hint."""
    return "strategy=broadcast" in rows._jdf.queryExecution().analyzed().simpleString(1)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed `rows` to a dimension with one or a few rows per key.

    `how` is 'left', 'inner', 'semi' or 'anti'. Null keys match only if `nulls_match` is set.

    Also set `nulls_match` when the dimension is an aggregate of `rows` with no null keys. This skips
    the one-sided null filter, which would prevent the two sides from reusing their common subplan.
    """
    if not nulls_match:
        dimension = dimension.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the hashes of the most frequent keys and their salt bucket counts, for `salted_lookup`.

    Each row counts once unless a `weight` column is given.
    """
    num_buckets = F.ceil(
        (F.sum(weight) if weight else F.count("*")) / _ROWS_PER_SALT_BUCKET
    )
    skewed_keys = (
        rows.groupBy(F.xxhash64(*keys).alias("_hot"))
        .agg(num_buckets.alias("_shares"))
        .filter(F.col("_shares") > 1)
    )
    top_keys = skewed_keys.orderBy(F.desc("_shares"), "_hot").limit(_MAX_HOT_KEYS)
    return top_keys.withColumn("_shares", F.least("_shares", F.lit(_MAX_SALT_BUCKETS)))


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    by: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup`, salting hot keys with a hash of the `by` columns to spread them across tasks.

    AQE detects skew from compressed size, so it misses large numbers of narrow, similar rows. Null keys
    are salted too. Join key types must match on both sides. `rows` is scanned twice unless the result
    of `find_hot_keys` is passed as `hot`.
    """
    hot = F.broadcast(find_hot_keys(rows, keys) if hot is None else hot)
    num_buckets = F.nvl(F.col("_shares"), F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot, F.xxhash64(*keys) == F.col("_hot"), "left").select(
            *df.columns, salt.alias("_share")
        )

    salted_rows = with_salt(
        rows,
        F.pmod(
            F.xxhash64(*by),
            F.when(all_not_null(*keys), num_buckets).otherwise(_MAX_SALT_BUCKETS),
        ),
    )
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup(salted_rows, replicated_dimension, [*keys, "_share"], how).drop(
        "_share"
    )


def broadcast_or_salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    by: Sequence[str],
) -> DataFrame:
    """Use a broadcast `lookup` if the materialized `dimension` fits the limit, otherwise `salted_lookup`."""
    if fits_broadcast(dimension):
        return lookup(rows, F.broadcast(dimension), keys, how)
    return salted_lookup(rows, dimension, keys, how, by=by)


def without(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `existing`, using a null-safe anti join."""
    return lookup(rows, existing.select(*keys), keys, "anti", nulls_match=True)


def hash_keys(
    rows: DataFrame, keys: Sequence[str], reference: DataFrame | None = None
) -> DataFrame:
    """Hash each row's key for `filter_by_key_hashes`, first casting to the key types of `reference` if given."""
    key_cols = (
        keys
        if reference is None
        else [F.col(key).try_cast(reference.schema[key].dataType) for key in keys]
    )
    return rows.select(F.xxhash64(*key_cols).alias("_hash"))


def filter_by_key_hashes(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key hash is in `hashes` (from `hash_keys`), or drop them if `how` is 'anti'.

    Hashes can collide, so this is only a prefilter that reduces the rows an exact comparison must shuffle.
    """
    return rows.join(hashes, F.xxhash64(*keys) == F.col("_hash"), how)


def prefilter_by_keys(
    existing: DataFrame, arriving: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `existing` rows whose key is in `arriving`; nulls compare equal.

    If either the arriving keys or the key hashes common to both sides can be broadcast, a downstream join
    shuffles only the matches instead of the whole table. Both sides may be scanned twice.
    """
    arriving_keys = arriving.select(*keys)
    if fits_broadcast(arriving_keys):
        return lookup(
            existing, F.broadcast(arriving_keys), keys, "semi", nulls_match=True
        )
    common_hashes = checkpoint(
        hash_keys(existing, keys)
        .distinct()
        .join(hash_keys(arriving_keys, keys, existing).distinct(), "_hash")
    )
    return (
        filter_by_key_hashes(existing, F.broadcast(common_hashes), keys)
        if fits_broadcast(common_hashes)
        else existing
    )


def size_aware_anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join materialized inputs like `without`.

    If the existing keys or their hashes can be broadcast, non-matching rows are not shuffled.
    """
    existing = existing.select(*keys)
    if fits_broadcast(existing):
        return without(rows, F.broadcast(existing), keys)
    hashes = hash_keys(existing, keys, rows)
    if not fits_broadcast(hashes):
        return without(rows, existing, keys)
    unmatched, candidates = (
        filter_by_key_hashes(rows, F.broadcast(hashes), keys, how)
        for how in ("anti", "semi")
    )
    return unmatched.unionByName(without(candidates, existing, keys))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 2_000
) -> DataFrame:
    """Inner join two tables that may both have many rows for the same key.

    A many-to-many key has small input and huge output, so AQE does not detect the skew. Its rows are
    split into buckets of about `tile` rows on each side, and each pair of buckets is joined separately.
    Both inputs are scanned twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("left")).unionByName(
        right.select(*keys, F.lit(False).alias("left"))
    )
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("left") / tile).alias("_rows"),
            F.ceil(F.count_if(~F.col("left")) / tile).alias("_cols"),
        )
        .filter(F.col("_rows") * F.col("_cols") > 1)
    )

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        one = F.lit(1).cast("bigint")
        return lookup(rows, skewed_keys, keys).select(
            *rows.columns,
            (F.pmod(F.xxhash64(*rows.columns), F.nvl(F.col(salt_col), one)) + 1).alias(
                salt_col
            ),
            F.explode(F.sequence(one, F.nvl(F.col(replica_col), one))).alias(
                replica_col
            ),
        )

    tile_keys = ["_rows", "_cols"]
    return (
        assign_tiles(left, *tile_keys)
        .join(assign_tiles(right, *reversed(tile_keys)), [*keys, *tile_keys])
        .drop(*tile_keys)
    )
