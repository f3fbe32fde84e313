"""Parquet tables with a declared schema.

The files are the source of truth and the catalog only points to them, so a warehouse also works from
a session whose catalog starts empty.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.clock import in_period
from tripmart.functions.names import quoted
from tripmart.operators.conform import conform_to_schema, union_all
from tripmart.schemas import INT, columns
from tripmart.scratch import BROADCAST_VALUES
from tripmart.session import create_small_df
from tripmart.sources import catalog, storage

# Spark only splits partitions above the advisory size; buckets also spread out a busy day below that size.
_BUCKETS_PER_DAY = 8


class Table:
    """A directory of Parquet files. Every write is conformed to ``schema``, with ``defaults`` for missing columns.

    A table with a ``name`` of the form ``namespace.table`` is registered in the catalog after each write.
    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        name: str | None = None,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, object] | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = name
        self.partition_by = tuple(partition_by)
        self.defaults = defaults
        self.compression = compression
        self._stored_schema = schema

    def exists(self) -> bool:
        """Return whether the table exists in storage."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        return self._scan().selectExpr(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "overwrite", "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "overwrite", "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files."""
        self._write(df, "append", "static")

    def publish(self) -> None:
        """Register the table in the catalog so that SQL can query it by name."""
        if self.name and self.exists():
            catalog.register_table(
                self.spark, self.name, self.path, self._stored_schema, self.partition_by
            )

    def _scan(self) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(self.path)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str) -> None:
        output_df = self._arrange(conform_to_schema(df, self.schema, self.defaults))
        writer = output_df.write.mode(mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=self.compression
        )
        self.publish()


def overwrite_partition(df: DataFrame, path: str, **partition_spec: object) -> int:
    """Overwrite one partition with ``df`` and return the number of rows written.

    The partition is replaced only after all rows are written, and is left unchanged if ``df`` is empty.
    Concurrent writes to different partitions of the same directory are safe.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    # Unless the partition columns are literals, each task sorts its entire input by them and may spill.
    writer = observed_df.withColumns(
        {name: F.lit(value) for name, value in partition_spec.items()}
    ).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_spec
    ).parquet(path, compression="zstd")
    return observation.get.get("rows", 0)


def cluster_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance rows by day and hash bucket. Spark splits large partitions and coalesces small ones."""
    bucket_expr = (
        f"pmod(hash({', '.join(map(quoted, df.columns))}), {_BUCKETS_PER_DAY})"
    )
    bucketed_df = df.selectExpr(
        "*", f"date({quoted(time_col)}) AS _day", f"{bucket_expr} AS _share"
    )
    return bucketed_df.hint("rebalance", "_day", "_share").drop("_day", "_share")


class DateClusteredTable(Table):
    """A table of one year's trips, optimized for filtering on ``trip_date``.

    It is partitioned by calendar month, ``trip_month``, and its files are sorted by date to allow data
    skipping with Parquet statistics. Out-of-range years cannot add partitions. Writes do not shuffle:
    apply ``cluster_by_day`` to rows that are not yet clustered by date, at the point where they are
    narrowest, or every task will write a small file for every month. Within a day, each file is sorted
    by the SQL expressions in ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        order: Sequence[str] = (),
        **options,
    ) -> None:
        super().__init__(spark, path, schema, **options)
        self.order = tuple(order)
        self.partition_by = (*self.partition_by, "trip_month")
        self._stored_schema = columns(schema, trip_month=INT)

    def read_months(self, months: Iterable[int]) -> DataFrame:
        """Return the rows whose ``trip_date`` falls in one of the given calendar months."""
        return (
            self._scan()
            .where(F.col("trip_month").isin(sorted(months)))
            .selectExpr(*self.schema.names)
        )

    def probe(
        self,
        keys_df: DataFrame,
        how: str = "left_semi",
        max_values: int = BROADCAST_VALUES,
    ) -> DataFrame:
        """Semi-join the table to ``keys_df``, or anti-join with ``left_anti``, reading only the keys' months.

        ``keys_df`` should be materialized and hold narrow columns of this table, including ``trip_date``. A batch
        typically falls in one month, with a few late rows in many others. The months with the fewest keys, up to
        ``max_values`` values in total, use a broadcast join. Only the remaining months are shuffled.
        """
        month_col = F.month("trip_date")
        key_counts = sorted(
            (count, month)
            for month, count in keys_df.groupBy(month_col).count().collect()
        )
        months = [month for _, month in key_counts]
        num_broadcast = sum(
            total * len(keys_df.columns) <= max_values
            for total in accumulate(count for count, _ in key_counts)
        )

        def join_months(subset: list[int], strategy: str) -> DataFrame:
            return self.read_months(subset).join(
                keys_df.where(month_col.isin(subset)).hint(strategy),
                keys_df.columns,
                how,
            )

        return union_all(
            [
                join_months(months[:num_broadcast], "broadcast"),
                join_months(months[num_broadcast:], "merge"),
            ]
        )

    def read_period(self, start: date, end: date) -> DataFrame:
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        months = {
            (start + timedelta(days)).month
            for days in range(min((end - start).days, 366))
        }
        return self.read_months(months).where(in_period(F.col("trip_date"), start, end))

    def _arrange(self, df: DataFrame) -> DataFrame:
        with_month_df = df.withColumn("trip_month", F.month("trip_date"))
        return with_month_df.sortWithinPartitions(
            *self.partition_by, "trip_date", *map(F.expr, self.order)
        )
