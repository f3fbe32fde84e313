"""Event sequence reports. They take clean trips with business keys.

To avoid sorting a whole vendor, location or year in one task, events are bucketed into time slots
that are processed independently. Only per-slot aggregates are carried across slot boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    midnight_micros,
    slot_start,
    to_micros,
    year_period,
)


def _convert_times_to_micros(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumns(
        {
            event: to_micros(F.col(f"{event}_datetime"))
            for event in ("pickup", "dropoff")
        }
    )


def vendor_feed_gaps(trips_df: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` in which a vendor reported no pickups.

    Such a gap cannot fit inside a slot of that length, so only each slot's first and last pickup are needed.
    """
    return (
        _convert_times_to_micros(trips_df)
        .groupBy("vendor_id", slot_start(F.col("pickup"), threshold_hours * HOUR))
        .agg(F.min("pickup").alias("first"), F.max("pickup").alias("last"))
        .selectExpr(
            "vendor_id",
            "first",
            "lag(last) OVER (PARTITION BY vendor_id ORDER BY first) AS previous",
        )
        .where(f"first - previous > {threshold_hours * HOUR}")
        .select(
            "vendor_id",
            from_micros(F.col("previous")).alias("gap_start"),
            from_micros(F.col("first")).alias("gap_end"),
            F.expr(f"(first - previous) / {HOUR} AS gap_hours"),
        )
    )


def trips_in_progress(trips_df: DataFrame, year: int) -> DataFrame:
    """Return active trips, occupied time and peak concurrency for each hour of the year with traffic.

    Uses a sweep line in which each trip is two events, +1 and -1, regardless of duration. Net change and
    peak are computed per minute and rolled up to hours, and a running total is carried across the year.
    """
    year_start, year_end = map(midnight_micros, year_period(year))
    events_df = (
        _convert_times_to_micros(trips_df)
        .selectExpr("stack(2, pickup, 1, dropoff, -1) AS (time, change)")
        .where(f"time < {year_end}")
        .groupBy(F.expr(f"greatest(time, {year_start}) AS time"))
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS starts"))
    )
    per_minute_df = _aggregate_into_slots(
        events_df,
        MINUTE,
        "max(level) AS peak",
        # A trip ending exactly on the hour is carried into that hour but does not count as active in it.
        f"sum(if(pmod(time, {HOUR}) = 0, change, starts)) AS joined",
        f"sum(change * (slot + {MINUTE} - time)) AS occupied",
    )
    per_hour_df = _aggregate_into_slots(
        per_minute_df.selectExpr("*", f"slot + {MINUTE} AS minute_end"),
        HOUR,
        "max(level - change + peak) AS peak",
        "sum(joined) AS joined",
        f"sum(occupied + cast(change AS decimal(18,0)) * (slot + {HOUR} - minute_end)) AS occupied",
    )
    return (
        trips_df.sparkSession.range(year_start, year_end, HOUR, numPartitions=1)
        .toDF("slot")
        .join(per_hour_df, "slot", "left")
        .selectExpr(
            "*",
            "sum(change) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried",
        )
        .fillna(0, ["carried", "joined", "occupied"])
        .select(
            from_micros(F.col("slot")).alias("hour_start"),
            F.expr("carried + joined AS active_trips"),
            F.expr(
                f"double(cast(carried AS decimal(18,0)) * {HOUR} + occupied) / {SECOND} AS occupied_seconds"
            ),
            F.expr("carried + if(time = slot, peak, greatest(peak, 0)) AS peak_trips"),
        )
        .where("active_trips > 0")
    )


def _aggregate_into_slots(
    timeline_df: DataFrame, length: int, *agg_exprs: str
) -> DataFrame:
    """Aggregate rows into time slots. ``agg_exprs`` may use ``level``, the running sum of ``change`` in the slot."""
    return (
        timeline_df.withColumn("slot", slot_start(F.col("time"), length))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY slot ORDER BY time ROWS UNBOUNDED PRECEDING) AS level",
        )
        .groupBy("slot")
        .agg(
            F.min("time").alias("time"),
            F.sum("change").alias("change"),
            *map(F.expr, agg_exprs),
        )
    )


def next_pickup_wait(
    trips_df: DataFrame, max_wait_minutes: int = 60, slot_seconds: int = 60
) -> DataFrame:
    """Summarize, per location, the wait from a dropoff to the same vendor's next pickup there.

    This is a forward as-of join implemented as a sweep within slots; slot length does not affect the result.
    A dropoff after its slot's last pickup matches the first pickup of a later slot, found via per-slot aggregates.
    The aggregates and the sweep read the same shuffle output, so no task holds both its events and their slots at once.
    """
    unpivot_expr = "stack(2, dropoff_location_id, dropoff, 1, pickup_location_id, pickup, 0) AS (location_id, time, dropoffs)"
    # A struct join key matches even when an ID is null. Its hash is the leading key to make sorting cheap.
    slot_key = F.struct(
        slot_start(F.col("time"), slot_seconds * SECOND).alias("start"),
        "location_id",
        "vendor_id",
    )
    events_df = (
        _convert_times_to_micros(trips_df)
        .selectExpr("vendor_id", unpivot_expr)
        .groupBy("vendor_id", "location_id", "time")
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.expr("min(dropoffs) = 0 AS has_pickup"),
        )
        .select(slot_key.alias("slot"), "time", "dropoffs", "has_pickup")
        .withColumn("hash", F.xxhash64("slot"))
        .repartition("hash", "slot")
    )
    first_pickup_expr = "min(if(has_pickup, time, NULL))"
    slots_desc_window = (
        "PARTITION BY slot.location_id, slot.vendor_id ORDER BY slot.start DESC"
    )
    later_pickup_expr = f"min(first) OVER ({slots_desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later_pickups_df = (
        events_df.groupBy("hash", "slot")
        .agg(
            F.expr(first_pickup_expr).alias("first"),
            F.sum("dropoffs").alias("dropoffs"),
        )
        .withColumn("later_pickup", F.expr(later_pickup_expr))
        .where("dropoffs > 0")
        .drop("first", "dropoffs")
    )
    lookahead_window = (
        "PARTITION BY hash, slot ORDER BY time DESC ROWS UNBOUNDED PRECEDING"
    )
    match_filter = f"FILTER (WHERE wait <= {max_wait_minutes * MINUTE})"
    return (
        events_df.join(later_pickups_df.hint("merge"), ["hash", "slot"])
        .withColumn(
            "wait",
            F.expr(
                f"coalesce({first_pickup_expr} OVER ({lookahead_window}), later_pickup) - time"
            ),
        )
        .where("dropoffs > 0")
        .groupBy(F.col("slot.location_id").alias("location_id"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.expr(f"coalesce(sum(dropoffs) {match_filter}, 0) AS matched_dropoffs"),
            F.expr(
                f"sum(wait / {SECOND} * dropoffs) {match_filter} / sum(dropoffs) {match_filter} AS mean_wait_seconds"
            ),
        )
    )
