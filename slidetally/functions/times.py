"""Timestamp arithmetic in UTC, independent of the session time zone.

Spark's intervals and date casts use the session time zone, where DST can make a day 23 or 25 hours.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Add exactly ``duration`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    """Divide ``microseconds`` by ``duration``, rounding towards negative infinity."""
    divisor = lit(to_microseconds(duration))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div_duration(unix_micros(timestamp), timedelta(days=1)).cast("int")
    )


def known_before(timestamp: Column, cutoff: datetime) -> Column:
    """Check whether a row existed before ``cutoff``. Always true for a null timestamp."""
    return timestamp.isNull() | (timestamp < lit(cutoff))
