"""Date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600 * 10**6
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Return the first day of the timestamp's UTC 'week' (a Monday), 'month', 'quarter' or 'year'."""
    return trunc(utc_date(timestamp), period)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by daylight saving changes."""
    return unix_micros(end) - unix_micros(start)
