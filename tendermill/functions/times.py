"""Local timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Return midnight on the given date as a local timestamp."""
    return day.cast("timestamp_ntz")


def to_local_date(timestamp: Column | str) -> Column:
    """Return the date part of a local timestamp."""
    return F.to_date(timestamp)


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of a local timestamp's month."""
    return F.trunc(to_local_date(timestamp), "month")


def in_window(timestamp: Column, from_date: Column, to_date: Column) -> Column:
    """Return whether a timestamp is between the two dates' midnights, inclusive, excluding the rest of ``to_date``."""
    return timestamp.between(start_of_day(from_date), start_of_day(to_date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")
