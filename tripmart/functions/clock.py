"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

``timestamp_diff``, ``date_trunc`` and ``unix_micros`` first convert these timestamps to the session time
zone, which shifts values around DST transitions. This module uses interval arithmetic to avoid that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp (the inverse of ``to_micros``)."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def midnight_micros(day: date) -> int:
    """Return the start of ``day`` in epoch microseconds, consistent with ``to_micros``."""
    return (day - date(1970, 1, 1)).days * DAY


def slot_start(micros: Column, length: int) -> Column:
    """Floor epoch microseconds to a multiple of ``length``, including for times before 1970."""
    return micros - F.pmod(micros, F.lit(length))


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded half away from zero to two decimal places."""
    micros = micros_between(start, end)
    micros_per_hundredth = MINUTE // 100
    rounding_offset = F.when(end < start, -micros_per_hundredth // 2).otherwise(
        micros_per_hundredth // 2
    )
    hundredths = F.call_function(
        "div", micros + rounding_offset, F.lit(micros_per_hundredth)
    )
    return hundredths.cast("decimal(17,0)") * F.expr("0.01")


def month_period(year: int, month: int) -> tuple[date, date]:
    """Return a month's inclusive start date and exclusive end date."""
    return date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)


def year_period(year: int) -> tuple[date, date]:
    """Return a year's inclusive start date and exclusive end date."""
    return date(year, 1, 1), date(year + 1, 1, 1)


def in_period(day: Column, start: date, end: date) -> Column:
    """Check whether ``day`` is in the half-open range ``[start, end)``."""
    return (day >= start) & (day < end)
