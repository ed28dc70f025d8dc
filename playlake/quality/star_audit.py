"""Star schema audits: conflicting records, referential integrity and control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.instants import MONTH_COLUMNS
from playlake.functions.keys import all_not_null
from playlake.model.songs import artist_attributes, song_attributes
from playlake.operators.joins import lookup

_NUMERIC_FIELDS = {"year", "duration", "latitude", "longitude"}


def find_record_conflicts(records: DataFrame) -> DataFrame:
    """Find fields with more than one distinct value across the cleaned records of a song or artist.

    Nulls do not count as conflicts. The `records` column counts all records with that id, including duplicates.
    """
    entities = {"song": song_attributes(), "artist": artist_attributes()}
    field_entries = [
        _to_field_entry(entity, field, value)
        for entity, fields in entities.items()
        for field, value in fields.items()
    ]
    group_keys = ("entity", "entity_id", "field")
    return (
        records.select(F.inline(F.array(*field_entries)))
        .filter(all_not_null("entity_id"))
        .groupBy(*group_keys, "text", "number")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count_if(all_not_null("text") | all_not_null("number")).alias(
                "distinct_values"
            ),
            F.sum("count").alias("records"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def count_orphans(
    relationship_name: str,
    referencing_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    weight: str | None = None,
) -> DataFrame:
    """Return a single row counting the rows that reference `dimension_df` by `key`, and the orphan rows and keys.

    If `referencing_df` is pre-aggregated, `weight` names its row count column.
    """
    key_counts = (
        referencing_df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.sum(weight or F.lit(1)).alias("count"))
    )
    is_orphan = F.isnull("found")
    return lookup(
        key_counts, dimension_df.select(key, F.lit(True).alias("found")), [key]
    ).agg(
        F.lit(relationship_name).alias("link"),
        F.zeroifnull(F.sum("count")).alias("referring_rows"),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def control_totals(songplays: DataFrame) -> DataFrame:
    """Compute engine-independent monthly totals for verifying that a copy of the fact table is complete.

    `id_sum` is a checksum that sums the first six hex digits of each id, so it also detects replaced rows.
    """
    id_prefix_value = F.conv(F.substring("songplay_id", 1, 6), 16, 10).cast("bigint")
    return songplays.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("plays"),
        F.count("song_id").alias("matched_plays"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.sum(id_prefix_value).alias("id_sum"),
    )


def _to_field_entry(entity: str, field: str, value: Column) -> Column:
    """Build a struct holding one field of a record. Numeric values stay numeric so that 0.0 equals -0.0."""
    text, number = (
        (F.lit(None), value) if field in _NUMERIC_FIELDS else (value, F.lit(None))
    )
    return F.struct(
        F.lit(entity).alias("entity"),
        F.col(f"{entity}_id").alias("entity_id"),
        F.lit(field).alias("field"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
