"""Decimal aggregates that round at most once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(measure: Column | str) -> Column:
    """Sum a measure with two decimal places as ``decimal(30,2)``, returning 0 for empty input."""
    return F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(30,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimal places, or null if ``count`` is 0.

    This avoids the double rounding in ``round(avg(x), 2)``, where Spark's decimal average keeps only six places.
    """
    return F.round(F.try_divide(total.cast("decimal(22,2)"), count), 2).cast(
        "decimal(12,2)"
    )


def exact_percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half to even to four decimal places, or null if ``total`` is 0."""
    return F.bround(F.try_divide((count * 100).cast("decimal(18,0)"), total), 4).cast(
        "decimal(7,4)"
    )
