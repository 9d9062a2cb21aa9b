"""Timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    hour,
    lit,
    minute,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

# Time zone for landing partition dates and prime-time reporting.
LOCAL_TIMEZONE = "America/Chicago"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(
    timestamp: Column | str, interval: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift a timestamp by exactly `interval * multiplier`."""
    return timestamp_micros(
        unix_micros(timestamp)
        + lit(to_microseconds(interval)).cast("long") * multiplier
    )


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`s."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch (UTC)."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def to_local_time(timestamp: Column | str, timezone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `timezone`, as a `timestamp_ntz`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(timezone), utc_time)


def format_chart_label(timestamp: Column | str) -> Column:
    """Return an axis label in UTC, such as 'Mar 9 01:00'."""
    utc_time = to_local_time(timestamp)
    date_label = date_format(utc_date(timestamp), "MMM d")
    return format_string("%s %02d:%02d", date_label, hour(utc_time), minute(utc_time))
