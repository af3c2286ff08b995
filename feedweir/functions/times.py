"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) timestamps, all interpreted as UTC.

Spark's `date_trunc`, `unix_seconds` and `timestampdiff` convert these values using the session time
zone, shifting any that fall in a daylight-saving gap. These helpers don't depend on that time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# A time of day followed by a UTC offset or zone name. Spark parses it only if it includes seconds.
ZONED_TIMESTAMP_PATTERN = r"\d[ T][\d:.]++\s*+[A-Z+-]"
MINUTES_BEFORE_ZONE_PATTERN = r"\d[ T]\d\d:\d\d(?=\s*+[A-Z+-])"


def utc_now() -> datetime:
    """Return the current naive UTC time. Jobs call this once so all their rows share a timestamp."""
    return to_naive_utc(datetime.now(timezone.utc))


def to_naive_utc(value: datetime) -> datetime:
    """Convert `value` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        value
        if value.tzinfo is None
        else value.astimezone(timezone.utc).replace(tzinfo=None)
    )


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value)}'")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide with full 64-bit precision, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return integer_divide(end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(ts: Column) -> Column:
    return micros_between(timestamp_ntz_lit(EPOCH), ts)


def add_micros(ts: Column, micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, ts)


def shift_timestamp(ts: Column, offset: timedelta) -> Column:
    """Add `offset`, which may be negative, to `ts`."""
    return add_micros(ts, lit(offset // MICROSECOND))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file modification time, to UTC TIMESTAMP_NTZ."""
    return add_micros(timestamp_ntz_lit(EPOCH), unix_micros(instant))


def coerce_timestamp(value: Column, source_type: DataType) -> Column:
    """Cast a timestamp or string of `source_type` to TIMESTAMP_NTZ; null for invalid strings.

    Values with a time zone are converted to UTC.
    """
    naive_ts = value.try_cast("timestamp_ntz")
    if isinstance(source_type, TimestampType):
        return to_utc_ntz(value)
    if isinstance(source_type, StringType):
        zoned_ts = regexp_replace(value, MINUTES_BEFORE_ZONE_PATTERN, "$0:00").try_cast(
            "timestamp"
        )
        return when(
            value.rlike(ZONED_TIMESTAMP_PATTERN), to_utc_ntz(zoned_ts)
        ).otherwise(naive_ts)
    return naive_ts


def to_interval_index(ts: Column, interval: timedelta) -> Column:
    """Return the number of intervals from the epoch to `ts`, rounded down."""
    micros = epoch_micros(ts)
    interval_micros = interval // MICROSECOND
    return integer_divide(micros - pmod(micros, interval_micros), interval_micros)


def from_interval_index(index: Column, interval: timedelta) -> Column:
    """Return the timestamp `index` intervals after the epoch."""
    return add_micros(timestamp_ntz_lit(EPOCH), index * (interval // MICROSECOND))


def floor_time(ts: Column, interval: timedelta) -> Column:
    """Return the last interval boundary at or before `ts`."""
    return from_interval_index(to_interval_index(ts, interval), interval)


def next_interval_boundary(ts: Column, interval: timedelta) -> Column:
    """Return the first interval boundary strictly after `ts`, i.e. the next scheduled run time."""
    return from_interval_index(to_interval_index(ts, interval) + 1, interval)


def epoch_seconds(ts: Column) -> Column:
    return to_interval_index(ts, SECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed, so 0.9 s to 1.1 s counts as one second."""
    return epoch_seconds(end) - epoch_seconds(start)


def day_of(column: str) -> Column:
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(day_of(column), "week")
