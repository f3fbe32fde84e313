"""Incremental demand aggregates per pickup location, computed from a stream of deliveries."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import HOUR, MINUTE, from_micros, slot_start, to_micros
from tripmart.functions.exact import exact_sum
from tripmart.functions.hashing import compact_hash
from tripmart.operators.conform import conform_to_schema, union_all
from tripmart.plans.trips import stage_trips, filter_valid_trips
from tripmart.schemas import (
    BINARY,
    DATE,
    DELIVERY_SCHEMA,
    INT,
    LONG,
    STAGED_MEASURE_TYPE,
    TIMESTAMP_NTZ,
    TOTAL_TYPE,
    columns,
)
from tripmart.scratch import materialize
from tripmart.sources.tables import Table
from tripmart.streaming.base import BatchPartitionedTable, ForeachBatchJob

_COUNTED_TRIPS_SCHEMA = columns(
    trip_hash=BINARY,
    pickup_location_id=INT,
    pickup=LONG,
    total_amount=STAGED_MEASURE_TYPE,
)
_SESSION_SCHEMA = columns(
    pickup_location_id=INT, first=LONG, last=LONG, trips=LONG, total_amount=TOTAL_TYPE
)
_SLOT_SCHEMA = columns(_SESSION_SCHEMA, slot=LONG)

HOURLY_DEMAND_SCHEMA = columns(
    pickup_location_id=INT,
    hour_start=TIMESTAMP_NTZ,
    trips=LONG,
    total_amount=TOTAL_TYPE,
)
BUSY_PERIOD_SCHEMA = columns(
    pickup_location_id=INT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trips=LONG,
    total_amount=TOTAL_TYPE,
)


def is_on_time() -> Column:
    """Return whether a pickup falls in its source file's month, with a one-day tolerance on either side.

    Unlike a watermark, this does not depend on arrival order.
    """
    month_start = "make_date(source_year, source_month, 1)"
    return F.expr(
        f"date(tpep_pickup_datetime) BETWEEN {month_start} - 1 AND add_months({month_start}, 1)"
    )


class _SlotCounter(ForeachBatchJob):
    """Deduplicates valid, on-time trips and aggregates them by location and time slot.

    Other valid rows are quarantined in ``set_aside``. A batch is deduplicated only against counted trips
    in its own pickup time range. That range is about a month per file, and Parquet statistics skip the
    rest, so the cost of a batch does not grow with history. ``publish`` merges each batch's slot totals
    into the output.
    """

    def __init__(self, spark: SparkSession, root: str, slot_length: int) -> None:
        super().__init__(spark, root)
        self.slot_length = slot_length
        self.set_aside = BatchPartitionedTable(
            spark, f"{root}/set_aside", DELIVERY_SCHEMA
        )
        self._counted = BatchPartitionedTable(
            spark, f"{root}/counted", _COUNTED_TRIPS_SCHEMA
        )

    @abstractmethod
    def publish(
        self, slots_df: DataFrame, batch_id: int, min_pickup: int, max_pickup: int
    ) -> None:
        """Merge the slot totals of a batch spanning ``min_pickup`` to ``max_pickup``. Must be idempotent."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.write(
            filter_valid_trips(batch_df).where(~is_on_time()), batch_id
        )

        on_time_df = batch_df.where(is_on_time())
        pickup_bounds = (
            to_micros(agg_func("tpep_pickup_datetime")) for agg_func in (F.min, F.max)
        )
        min_pickup, max_pickup = on_time_df.agg(*pickup_bounds).first()
        if min_pickup is None:
            return
        existing_df = self._counted.before(batch_id).where(
            F.col("pickup").between(min_pickup, max_pickup)
        )
        new_df = stage_trips(on_time_df, compact_hash).join(
            existing_df, "trip_hash", "left_anti"
        )
        written_df = self._counted.write(
            new_df.withColumn("pickup", to_micros(F.col("pickup_datetime"))), batch_id
        )

        slots_df = written_df.groupBy(
            "pickup_location_id",
            slot_start(F.col("pickup"), self.slot_length).alias("slot"),
        ).agg(
            F.min("pickup").alias("first"),
            F.max("pickup").alias("last"),
            F.count("*").alias("trips"),
            exact_sum("total_amount").alias("total_amount"),
        )
        self.publish(slots_df, batch_id, min_pickup, max_pickup)


class HourlyDemand(_SlotCounter):
    """Aggregates trips and revenue by pickup location and hour. Each batch rewrites only the affected months."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, HOUR)
        self.table = Table(
            spark,
            f"{root}/hours",
            columns(HOURLY_DEMAND_SCHEMA, month=DATE),
            partition_by=["month"],
        )
        self._slots = BatchPartitionedTable(spark, f"{root}/slots", _SLOT_SCHEMA)

    def publish(
        self, slots_df: DataFrame, batch_id: int, min_pickup: int, max_pickup: int
    ) -> None:
        def truncate_to_month(micros: Column) -> Column:
            return F.trunc(from_micros(micros), "month")

        start_micros = to_micros(
            truncate_to_month(F.lit(min_pickup)).cast(TIMESTAMP_NTZ)
        )
        end_micros = to_micros(
            F.add_months(truncate_to_month(F.lit(max_pickup)), 1).cast(TIMESTAMP_NTZ)
        )
        slot = F.col("slot")
        self._slots.write(slots_df, batch_id)
        self.table.replace_partitions(
            self._slots.read()
            .where((slot >= start_micros) & (slot < end_micros))
            .groupBy(
                truncate_to_month(slot).alias("month"),
                "pickup_location_id",
                from_micros(slot).alias("hour_start"),
            )
            .agg(
                F.sum("trips").alias("trips"),
                exact_sum("total_amount").alias("total_amount"),
            )
            .hint("rebalance", "month")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


class BusyPeriods(_SlotCounter):
    """Sessionizes each location's pickups into periods in which no gap exceeds ``gap_minutes``.

    The slot length equals the gap, so all pickups in a slot belong to the same period. Periods are built by
    merging slots, of which even the busiest location has only a few dozen a day; a late trip that bridges
    two periods needs no special handling.

    A batch can only affect periods that end at or after its cutoff (the ``reach`` column), one gap before its
    first pickup. It writes new versions of those periods and leaves older ones unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, root, gap_minutes * MINUTE)
        self.versions = BatchPartitionedTable(
            spark, f"{root}/period_versions", columns(_SESSION_SCHEMA, reach=LONG)
        )

    def publish(
        self, slots_df: DataFrame, batch_id: int, min_pickup: int, max_pickup: int
    ) -> None:
        cutoff = min_pickup - self.slot_length
        affected_df = _get_current_periods(
            self.versions.numbered().where(
                f"batch_id < {batch_id} AND last >= {cutoff}"
            )
        )
        window_spec = "PARTITION BY pickup_location_id ORDER BY first"
        previous_end = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        periods_df = (
            union_all(
                conform_to_schema(df, _SESSION_SCHEMA) for df in (affected_df, slots_df)
            )
            .selectExpr(
                "*", f"first - {previous_end} > {self.slot_length} AS after_gap"
            )
            .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS period")
            .groupBy("pickup_location_id", "period")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("trips").alias("trips"),
                exact_sum("total_amount").alias("total_amount"),
            )
        )
        self.versions.write(periods_df.withColumn("reach", F.lit(cutoff)), batch_id)

    def read(self) -> DataFrame:
        pickup_bounds = {
            f"{bound}_pickup": from_micros(F.col(bound)) for bound in ("first", "last")
        }
        return conform_to_schema(
            _get_current_periods(self.versions.numbered()).withColumns(pickup_bounds),
            BUSY_PERIOD_SCHEMA,
        )


def _get_current_periods(versions_df: DataFrame) -> DataFrame:
    """Return the periods not superseded by a later batch. The unpartitioned window has only one row per batch."""
    later_batches_window = (
        "ORDER BY batch_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    batches_df = versions_df.select("batch_id", "reach").distinct()
    cutoffs_df = materialize(
        batches_df.selectExpr(
            "batch_id", f"min(reach) OVER ({later_batches_window}) AS replaced_from"
        )
    )
    return versions_df.join(cutoffs_df, "batch_id").where(
        "replaced_from IS NULL OR last < replaced_from"
    )
