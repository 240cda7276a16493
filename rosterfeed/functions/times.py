"""Column expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal.

    Jobs resolve their as-of time once so that every step uses the same value.
    """
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded toward negative infinity."""
    return F.floor(seconds_between(start, end)).cast("long")


def is_in_interval(timestamp: Column, start: Column, end: Column) -> Column:
    """Check whether `start <= timestamp < end`. A null bound never matches."""
    return (start <= timestamp) & (timestamp < end)


def is_open_at(end: Column, as_of: Column) -> Column:
    """Check whether `end` is null or strictly after `as_of`."""
    return end.isNull() | (end > as_of)


def format_date(timestamp: Column | str, pattern: str) -> Column:
    """Format the date in uppercase using a Spark pattern, e.g. `07-MAR-01` for `dd-MMM-yy`."""
    return F.upper(F.date_format(F.to_date(timestamp), pattern))


def format_year(timestamp: Column | str, default: str) -> Column:
    """Return the four-digit year, or `default` if the timestamp is null."""
    return F.coalesce(F.date_format(F.to_date(timestamp), "yyyy"), F.lit(default))


def parse_past_date(text: Column | str, pattern: str, max_year: int) -> Column:
    """Parse a date, returning null for invalid input.

    Two-digit years resolve to the 100-year window ending at `max_year`.
    """
    parsed = F.try_to_date(text, pattern)
    if "yyyy" in pattern:
        return parsed
    return F.when(F.year(parsed) > max_year, F.add_months(parsed, -1200)).otherwise(
        parsed
    )


def month_number(day: date) -> int:
    """Return a sequential month index, so month ranges can use integer arithmetic."""
    return day.year * 12 + day.month - 1


def next_month_number(timestamp: Column) -> Column:
    """Return the `month_number` of the first month that starts at or after `timestamp`."""
    previous_instant = timestamp - F.lit(ONE_MICROSECOND)
    return F.year(previous_instant) * 12 + F.month(previous_instant)


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        (month_index % 12 + 1).cast("int"),
        F.lit(1),
    )
