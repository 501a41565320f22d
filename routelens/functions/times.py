"""Column expressions for block timestamps, UTC time buckets and bucket labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The label of a bucket or selection that spans all dates.
ALL_TIME = "all"

_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_block_time(text: Column | str) -> Column:
    """Parse an ISO datetime as a timestamp, assuming UTC if it has no offset; null for any other input."""
    trimmed = trim(text)
    with_utc_suffix = when(
        trimmed.rlike(rf"{_DATETIME_PATTERN}\z"), concat(trimmed, lit("Z"))
    )
    return with_utc_suffix.when(
        trimmed.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), trimmed
    ).try_cast("timestamp")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string that round-trips through `parse_block_time`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round `timestamp` down to the start of its UTC bucket of length `bucket_seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(bucket_seconds * MICROS_PER_SECOND))
    )


def hour_start(date: Column | str, hour: Column | int) -> Column:
    """Return the timestamp `hour` hours after midnight UTC on `date`."""
    return timestamp_seconds((unix_date(date).cast("bigint") * 24 + hour) * HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing `date`."""
    return trunc(date, "week")


def day_label(date: Column | str) -> Column:
    """Format a date as 'YYYY-MM-DD'."""
    return date_format(date, "yyyy-MM-dd")


def hour_label(date: Column | str, hour: Column | str) -> Column:
    """Format a date and hour as 'YYYY-MM-DD HH:00'."""
    return format_string("%s %02d:00", day_label(date), hour)
