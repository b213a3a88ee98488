"""Date and time functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds for DST-safe arithmetic with ``unix_micros``."""
    return duration // timedelta(microseconds=1)
