"""Key skew detection and shuffle partition sizing by row count."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.names import quoted

ROWS_PER_TASK = 500_000

# Fewer rows than this do not justify a separate task, even if a core is idle.
_MIN_SKEWED_ROWS = 20_000
_NUM_BUCKETS = 1 << 16


class KeySkew(NamedTuple):
    """A key's hash ``bucket``, whether that bucket is skewed (``crowded``), and the number of ``tasks`` for the rest."""

    bucket: Column
    crowded: Column
    tasks: int


def measure_key_skew(df: DataFrame, key: Sequence[str]) -> KeySkew:
    """Count rows per hash bucket of the key. Only the key columns are read, and only counts are shuffled.

    When keys are mostly unique, map-side aggregation saves nothing and makes each task buffer its whole
    input. Repartitioning into ``tasks`` partitions first keeps each task at about ``ROWS_PER_TASK`` rows for any
    table size. A bucket with more rows than that is skewed, and should be aggregated before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(0), *map(quoted, key)), F.lit(_NUM_BUCKETS))
    unskewed_rows, skewed_buckets = (
        df.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("size"))
        .selectExpr(
            f"coalesce(sum(size) FILTER (WHERE size <= {ROWS_PER_TASK}), 0)",
            f"collect_list(bucket) FILTER (WHERE size > {ROWS_PER_TASK})",
        )
        .first()
    )
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        unskewed_rows // _MIN_SKEWED_ROWS,
    )
    return KeySkew(
        bucket,
        bucket.isin(skewed_buckets) if skewed_buckets else F.lit(False),
        max(ceil(unskewed_rows / ROWS_PER_TASK), min_tasks, 1),
    )
