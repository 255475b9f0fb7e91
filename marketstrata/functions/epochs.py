"""Conversions between epoch values and UTC dates and timestamps.

Spark's casts between these types depend on the session time zone. These expressions use
integer and interval arithmetic instead, so their results are the same in every session.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"


def floor_div(value: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so timestamps before 1970 fall in the correct time bucket."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def day_of_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, MILLIS_PER_DAY).cast("int"))


def day_of_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_time(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to epoch microseconds."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def iso_micros(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to epoch microseconds, returning null for any other input.

    A UTC offset is applied if present; otherwise UTC is assumed.
    """
    pattern = rf"^({_ISO_MINUTE})({_ISO_SECONDS})?({_ISO_ZONE})?\z"
    minute, seconds, zone = (
        F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
        for group in (1, 2, 3)
    )
    normalised = F.concat(
        minute, F.coalesce(seconds, F.lit(":00")), F.coalesce(zone, F.lit("Z"))
    )
    is_complete = text.rlike(rf"^{_ISO_MINUTE}{_ISO_SECONDS}(?:{_ISO_ZONE})\z")
    return F.unix_micros(
        F.when(is_complete, text).otherwise(normalised).try_cast("timestamp_ltz")
    )


def midnight_micros(day: dt.date) -> int:
    """Return the start of a UTC day in epoch microseconds, for Parquet predicate pushdown."""
    return (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
