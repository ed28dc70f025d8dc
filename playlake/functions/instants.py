"""UTC date and time helpers.

Date parts are derived from the epoch value, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MONTH_COLUMNS = ("year", "month")


def midnight_ms(day: date) -> int:
    """Return the start of `day` in UTC as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert `epoch_ms` to a timestamp without losing precision. Return null outside the years 1 to 9999."""
    in_range = epoch_ms.between(
        midnight_ms(date.min), midnight_ms(date.max) + DAY_MS - 1
    )
    return F.when(in_range, F.timestamp_millis(epoch_ms))


def period_index(timestamp: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods of length `period_ms` between the epoch and `timestamp`."""
    return F.floor(F.unix_millis(timestamp) / period_ms)


def period_start(timestamp: Column | str, period_ms: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of length `period_ms`."""
    return F.timestamp_millis(period_index(timestamp, period_ms) * period_ms)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp` as days since the Unix epoch."""
    return period_index(timestamp, DAY_MS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR_MS), F.lit(24)).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week that contains `timestamp`."""
    return F.trunc(utc_date(timestamp), "week")


def month_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the `year` and `month` columns used to partition plays."""
    day = utc_date(timestamp)
    return {"year": F.year(day), "month": F.month(day)}


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (Monday is 0)."""
    day = utc_date(timestamp)
    return {
        "hour": utc_hour(timestamp),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.weekday(day),
    }
