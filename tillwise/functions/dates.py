"""Date and time arithmetic in the shop's local wall-clock time.

Timestamps have no time zone and a day is always 24 hours, so results do not depend on the
session time zone or on daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, make_dt_interval, trunc, weekday

SATURDAY = 5


def timestamp(value: datetime | None) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def days(num_days: int | Column) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``, rounding toward negative infinity."""
    calendar_days = datediff(end, start)
    last_day_incomplete = start + days(calendar_days) > end
    return calendar_days - last_day_incomplete.cast("long")


def is_weekend(time: Column) -> Column:
    """Return whether ``time`` falls on a Saturday or Sunday."""
    return weekday(time) >= SATURDAY


def month_start(time: Column) -> Column:
    """Return the first day of the calendar month containing ``time``."""
    return trunc(time.cast("date"), "month")
