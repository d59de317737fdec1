"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Buckets are numbered from this origin, so indices are never negative and all widths are equal.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def add_interval_sql(ts: str, interval: timedelta) -> str:
    """Return SQL that adds `interval`, in whole seconds, to `ts`."""
    return f"({ts} + INTERVAL '{interval // timedelta(seconds=1)}' SECOND)"


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE) / 60")


def at_time_of_day(date_col: str, hour: str, minute: str = "0") -> Column:
    """Combine the date part of `date_col` with the given hour and minute."""
    return F.expr(
        f"CAST(date({date_col}) AS TIMESTAMP_NTZ) + make_dt_interval(0, {hour}, {minute})"
    )


def floor_to_hour(ts: str) -> Column:
    return at_time_of_day(ts, f"hour({ts})")


def round_to_hour(ts: str) -> Column:
    """Round to the nearest hour, with 30 minutes rounding up."""
    return floor_to_hour(add_interval_sql(ts, HOUR / 2))


def time_bucket(ts: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`."""
    return F.expr(
        f"CAST({ts} - {_ORIGIN} AS BIGINT) DIV {width // timedelta(seconds=1)}"
    )


def slot_start(ts: str, width: timedelta) -> Column:
    """Return the start time of the bucket containing `ts`."""
    return F.expr(_ORIGIN) + time_bucket(ts, width) * F.lit(width)


def time_bucket_start(bucket_index: int, width: timedelta) -> Column:
    """Return the start time of the given bucket as a constant expression."""
    return F.expr(add_interval_sql(_ORIGIN, bucket_index * width))


def overlapping_time_buckets(start: str, end: str, width: timedelta) -> Column:
    """Return the indices of all buckets overlapping the range from `start` to `end`, inclusive."""
    return F.sequence(time_bucket(start, width), time_bucket(end, width))


def format_iso_timestamp(ts: str) -> Column:
    """Format the timestamp as yyyy-MM-ddTHH:mm:ss."""
    return F.expr(f"replace(substring_index(CAST({ts} AS STRING), '.', 1), ' ', 'T')")


def to_utc(local_ts: str, time_zone: str) -> Column:
    """Convert local time to UTC. Times in a DST gap or overlap use the earlier offset."""
    return F.expr(f"convert_timezone({time_zone}, 'UTC', {local_ts})")
