"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import lookup


def find_changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows 'added' or 'changed' in `new`, with `old_` and `new_` values for each non-key column."""
    value_columns = [name for name in new.columns if name not in key]
    snapshots = {
        version: df.select(*key, F.struct(*value_columns).alias(version))
        for version, df in (("old", old), ("new", new))
    }
    return (
        lookup(snapshots["new"], snapshots["old"], key, nulls_match=True)
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *key,
            F.when(F.isnull("old"), "added").otherwise("changed").alias("change_type"),
            *(
                F.col(version)[name].alias(f"{version}_{name}")
                for name in value_columns
                for version in snapshots
            ),
        )
    )
