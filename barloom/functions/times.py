"""Time bucketing helpers. All arithmetic uses epoch microseconds, so it is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from barloom.functions.numbers import as_column, floor_divide
from barloom.settings import TIMEFRAMES, Timeframe

DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=timezone.utc)
# Origin for buckets whose width comes from the catalog. It is a Monday, so weekly buckets start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=timezone.utc)
# Earlier than any realistic date, but still within the valid timestamp range.
MIN_EPOCH_SECONDS = -(10**11)


def micros(duration: timedelta | Column) -> Column:
    """Convert a duration to microseconds. A Column is assumed to be in microseconds already."""
    if isinstance(duration, Column):
        return duration
    return lit(duration // timedelta(microseconds=1)).cast("long")


def shift_timestamp(ts: Column | str, duration: timedelta | Column) -> Column:
    """Add an exact duration to ``ts``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + micros(duration))


def from_micros(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def bucket_number(
    ts: Column | str, width: timedelta | Column, origin: datetime = EPOCH
) -> Column:
    """Return the index of the bucket containing ``ts``, counted from ``origin``."""
    return floor_divide(unix_micros(ts) - micros(origin - EPOCH), micros(width))


def time_bucket(
    ts: Column | str, width: timedelta | Column, origin: datetime = EPOCH
) -> Column:
    """Return the start of the bucket containing ``ts``. Buckets are start-inclusive and end-exclusive."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - micros(origin - EPOCH), micros(width))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(bucket_number(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(ts), "month")


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp like ``2024-01-01 06:00:00+00:00``, with fractional seconds only if they are nonzero."""
    utc_ntz = timestamp_add(
        "microsecond", unix_micros(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(utc_ntz.cast("string"), lit("+00:00"))


def is_within(
    ts: Column | str, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether ``ts`` is at or after ``since`` and before ``until``. Either bound may be None."""
    meets_lower_bound = as_column(ts) >= as_utc(since) if since else lit(True)
    return (
        meets_lower_bound & (as_column(ts) < as_utc(until))
        if until
        else meets_lower_bound
    )


def timeframe_width(
    label: Column | str = "timeframe", timeframes: Sequence[Timeframe] = TIMEFRAMES
) -> Column:
    """Return the bucket width of a timeframe in microseconds, or null for an unknown label."""
    return coalesce(
        *[when(as_column(label) == tf.label, micros(tf.width)) for tf in timeframes]
    )


def as_utc(ts: datetime | None) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC and None as the current time."""
    if ts is None:
        return datetime.now(timezone.utc)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
