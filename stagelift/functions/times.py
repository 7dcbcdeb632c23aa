"""Timestamp expressions that are independent of the session time zone.

Spark's calendar functions use the session time zone: ``date_trunc`` returns local midnight, and
adding days across a daylight-saving transition gains or loses an hour. These expressions operate
on epoch microseconds instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A meeting date is considered valid up to this many days after the as-of time.
MAX_FUTURE_DAYS = 28


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return the run's as-of time in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def time_literal(value: datetime, data_type: DataType | str = "timestamp") -> Column:
    """Return ``value`` as a ``data_type`` literal, using UTC for types without a time zone."""
    return lit(resolve_as_of(value).isoformat()).cast(data_type)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_fixed_days(instant: Column | str, days: int) -> Column:
    """Add ``days`` fixed 24-hour days to a timestamp."""
    return timestamp_micros(unix_micros(instant) + days * MICROS_PER_DAY)


def utc_day_start(instant: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(MICROS_PER_DAY)))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the timestamp's year and month in UTC, as ``YYYY-MM``."""
    date_str = utc_date(instant).cast("string")
    return left(date_str, length(date_str) - len("-DD"))


def is_too_far_ahead(
    date: Column,
    as_of: datetime | Column,
    days: int = MAX_FUTURE_DAYS,
    data_type: DataType | str = "timestamp",
) -> Column:
    """Return whether ``date`` is strictly more than ``days`` 24-hour days after ``as_of``.

    ``as_of`` is a datetime or a timestamp column. ``data_type`` is the type of ``date``; types
    without a time zone are treated as UTC. Returns false where ``date`` or ``as_of`` is null.
    """
    if isinstance(as_of, datetime):
        cutoff = time_literal(resolve_as_of(as_of) + timedelta(days=days), data_type)
    else:
        cutoff = add_fixed_days(as_of, days)
    return coalesce(date > cutoff, lit(False))


def reset_future_date(
    date: Column,
    as_of: datetime | Column,
    days: int = MAX_FUTURE_DAYS,
    data_type: DataType | str = "timestamp",
) -> Column:
    """Reset dates more than ``days`` days after ``as_of`` to the start of the as-of UTC day."""
    if isinstance(as_of, datetime):
        midnight = resolve_as_of(as_of).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        day_start = time_literal(midnight, data_type)
    else:
        day_start = utc_day_start(as_of)
    return when(is_too_far_ahead(date, as_of, days, data_type), day_start).otherwise(
        date
    )
