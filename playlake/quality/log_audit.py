"""Event log audits, including row count reconciliation, arrival delays and key violations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.instants import epoch_ms_to_timestamp, utc_date
from playlake.functions.keys import all_not_null
from playlake.model.plays import (
    ATTRIBUTES,
    is_logged_in,
    is_play,
    is_play_page,
    is_well_formed,
    songplay_id,
)
from playlake.model.specs import PLAY_KEY
from playlake.operators.joins import lookup
from playlake.sources.schemas import EVENT_JSON_SCHEMA

# Maps Spark variant type name prefixes to JSON types. Any other type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def get_first_arrivals(events: DataFrame) -> DataFrame:
    """Return each play key with the earliest `file_date` on which it was delivered."""
    return (
        events.filter(is_play())
        .groupBy(*PLAY_KEY)
        .agg(F.min("file_date").alias("file_date"))
    )


def reconcile_row_counts(events: DataFrame) -> DataFrame:
    """Count the rows dropped at each cleaning step and the resulting plays, per file date.

    A play is counted on its first arrival date. The five counts sum to `total_rows`.
    """
    step_counts = events.groupBy("file_date").agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_well_formed()).alias("well_formed"),
        F.count_if(is_well_formed() & is_play_page()).alias("on_play_page"),
        F.count_if(is_well_formed() & is_play_page() & is_logged_in()).alias(
            "deliveries"
        ),
    )
    arrival_counts = get_first_arrivals(events).groupBy("file_date").count()
    play_count = F.zeroifnull("count")
    return lookup(step_counts, arrival_counts, ["file_date"]).select(
        "file_date",
        "total_rows",
        (F.col("total_rows") - F.col("well_formed")).alias("malformed"),
        (F.col("well_formed") - F.col("on_play_page")).alias("other_page"),
        (F.col("on_play_page") - F.col("deliveries")).alias("logged_out"),
        (F.col("deliveries") - play_count).alias("redelivered"),
        play_count.alias("plays"),
    )


def check_delivery_volumes(
    events: DataFrame, lookback_weeks: int = 4, threshold_ratio: float = 1.4
) -> DataFrame:
    """Classify each day's row count as 'missing', 'low', 'high' or 'ok', from the first file date to the last.

    The baseline `typical_rows` is the median volume delivered on the same weekday over `lookback_weeks`;
    with no baseline the verdict is 'unknown'. Missing or duplicated files pass every key check, so only volume
    reveals them. The default `threshold_ratio` is midway between a normal day and a doubled or halved one.
    """
    # Unpartitioned windows are safe here: they process one row per day, regardless of log size.
    file_date = F.col("file_date")
    row_count = F.col("row_count")
    baseline = F.col("typical_rows")
    date_window = Window.orderBy(file_date)
    gap_end_date = F.coalesce(
        F.date_sub(F.lead(file_date).over(date_window), 1), file_date
    )
    daily_counts = (
        events.groupBy(file_date)
        .count()
        .withColumn("until", gap_end_date)
        .select(
            F.posexplode(F.sequence(file_date, F.col("until"))).alias(
                "gap", "file_date"
            ),
            "count",
        )
        .select(file_date, F.when(F.col("gap") == 0, F.col("count")).alias("row_count"))
    )
    lagged_counts = F.array(
        *(
            F.lag(row_count, 7 * week).over(date_window)
            for week in range(1, lookback_weeks + 1)
        )
    )
    verdict = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count * threshold_ratio <= baseline, "low")
        .when(row_count >= baseline * threshold_ratio, "high")
    )
    return (
        daily_counts.withColumn("earlier", lagged_counts)
        .select(
            file_date,
            F.zeroifnull(row_count).alias("row_count"),
            F.explode("earlier").alias("earlier"),
        )
        .groupBy(file_date, row_count)
        .agg(F.median("earlier").alias("typical_rows"))
        .withColumn("verdict", verdict.otherwise("ok"))
    )


def count_delivery_conflicts(events: DataFrame) -> DataFrame:
    """Return each field with conflicting values across duplicate play events, and the number of plays affected.

    Deduplication silently keeps one event. Values are compared by 64-bit hash to avoid shuffling strings.
    """
    conflict_flags = [
        (F.min(F.xxhash64(name)) != F.max(F.xxhash64(name))).alias(name)
        for name in ATTRIBUTES
    ]
    return (
        events.filter(is_play())
        .groupBy(*PLAY_KEY)
        .agg(F.count("*").alias("deliveries"), *conflict_flags)
        .filter(F.col("deliveries") > 1)
        .agg(
            F.count("*").alias("redelivered_plays"),
            *(F.count_if(name).alias(name) for name in ATTRIBUTES)
        )
        .unpivot("redelivered_plays", list(ATTRIBUTES), "field", "conflicting_plays")
        .filter(F.col("conflicting_plays") > 0)
        .select("field", "redelivered_plays", "conflicting_plays")
    )


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Count plays by the days from event date to first arrival. The delay is negative if a clock runs ahead.

    `cumulative_share` is the fraction of plays captured by a reload with a lookback of that many days.
    """
    event_date = F.col("started")
    arrival_date = F.col("file_date")
    delays = (
        get_first_arrivals(events)
        .withColumn("started", utc_date(epoch_ms_to_timestamp(F.col("ts"))))
        .filter(all_not_null("started"))
        .groupBy(F.datediff(arrival_date, event_date).alias("delay_days"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(
                F.trunc(arrival_date, "month") != F.trunc(event_date, "month")
            ).alias("other_month_plays"),
        )
    )
    # Unpartitioned windows are safe here: they process one row per distinct delay, regardless of log size.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "cumulative_share",
        F.sum("plays").over(cumulative_window) / F.sum("plays").over(total_window),
    )


def find_key_violations(plays: DataFrame) -> DataFrame:
    """Return one row per play and key violation, identified by the play's raw log key."""
    plays_with_id = plays.withColumn("songplay_id", songplay_id())
    duplicate_ids = (
        plays_with_id.groupBy("songplay_id").count().filter(F.col("count") > 1)
    )
    conditions = {
        "null_user_id": F.isnull("user_id"),
        "null_start_time": F.isnull("start_time"),
        "shared_songplay_id": F.isnotnull("count"),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return lookup(
        plays_with_id, duplicate_ids, ["songplay_id"], nulls_match=True
    ).select(
        "userid",
        "sessionid",
        "iteminsession",
        "ts",
        F.explode(violations).alias("problem"),
        "songplay_id",
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return each top-level field and JSON type in single-object lines, with the first file it appears in.

    This exposes schema drift, since the declared schema ignores new fields and quarantines type changes.
    """
    object_lines = lines.filter(F.col("line").rlike(r"\A\s*\{"))
    fields_df = object_lines.lateralJoin(
        lines.sparkSession.tvf.variant_explode(F.try_parse_json(F.col("line").outer()))
    )
    type_name = F.substring_index(F.schema_of_variant("value"), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    json_type = F.coalesce(F.try_element_at(type_map, type_name), F.lit("number"))
    # min() on a string forces a sort aggregate, so first reduce the input with a per-file hash aggregate.
    counts_per_file = fields_df.groupBy(
        F.col("key").alias("field"), json_type.alias("json_type"), "file_path"
    ).count()
    field_stats = counts_per_file.groupBy("field", "json_type").agg(
        F.sum("count").alias("line_count"), F.min("file_path").alias("first_file")
    )
    is_declared = F.col("field").isin(EVENT_JSON_SCHEMA.names)
    return field_stats.select(
        "field", "json_type", "line_count", is_declared.alias("declared"), "first_file"
    )
