"""Exact distinct counts of integers using 64-bit bitmaps.

Surrogate keys are dense, so grouping by block lets a task store and shuffle one bit per key instead of one row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.names import quoted


def key_block(col_name: str) -> Column:
    """Return the index of the block of 64 consecutive values that contains each integer."""
    return F.expr(f"shiftright(bigint({quoted(col_name)}), 6)")


def count_distinct_in_block(col_name: str) -> Column:
    """Count the distinct values of an integer column. Each group must fall within a single ``key_block``."""
    return F.expr(
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({quoted(col_name)} & 63)))), 0)"
    )
