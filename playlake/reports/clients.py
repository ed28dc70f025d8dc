"""Traffic and error rates by client application, for detecting broken releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import integer_id
from playlake.model.plays import ATTRIBUTES, is_well_formed
from playlake.model.specs import PLAY_KEY
from playlake.operators.ranking import first_per_key, nulls_last

CLIENT_COLUMNS = ("app", "app_version", "device", "os")

# Matches the user agent prefix APP/VERSION (DEVICE; OS), with an optional leading double quote.
_USER_AGENT_PATTERN = r'\A"?{0}/{0} \({0}; {0}\)'.format(r'([^/;"()]+)')
_MIN_ERROR_STATUS = 400


def summarize_usage_and_errors(events: DataFrame) -> DataFrame:
    """Count deduplicated `events`, distinct `users` and `errors` per client, across all pages.

    Unparseable user agents form a single all-null group. `error_rate` excludes events with a null status.
    """
    deduplicated_events = first_per_key(
        events.filter(is_well_formed()), PLAY_KEY, nulls_last(ATTRIBUTES)
    )
    aggregations = {
        "events": F.count("*"),
        "errors": F.count_if(F.col("status") >= _MIN_ERROR_STATUS),
        "answered": F.count("status"),
    }
    # Pre-aggregate by user agent and user, so there are far fewer strings to parse.
    grouped_events = deduplicated_events.groupBy(
        "useragent", integer_id(F.col("userid")).alias("user_id")
    )
    client_fields = {
        name: F.nullif(
            F.regexp_extract("useragent", _USER_AGENT_PATTERN, group_index), F.lit("")
        )
        for group_index, name in enumerate(CLIENT_COLUMNS, 1)
    }
    return (
        grouped_events.agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(client_fields)
        .groupBy(*CLIENT_COLUMNS)
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("errors").alias("errors"),
            F.try_divide(F.sum("errors"), F.sum("answered")).alias("error_rate"),
        )
    )
