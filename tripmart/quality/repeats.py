"""Analyze trips reported more than once: exact duplicates, conflicting versions and reversals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.exact import exact_sum
from tripmart.functions.hashing import fingerprint
from tripmart.operators.copies import (
    count_row_occurrences,
    filter_by_keys,
    repeated_keys,
)
from tripmart.plans.trips import (
    clean_trips,
    distinct_trips,
    is_valid,
    trip_values,
    filter_valid_trips,
)
from tripmart.schemas import RIDE_KEY, SOURCE_COLUMNS
from tripmart.scratch import materialize

# The RIDE_KEY columns under their source names.
_SOURCE_RIDE_KEY = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
)


def cross_file_duplicates(deliveries: DataFrame) -> DataFrame:
    """Count duplicates by the file where the trip first appears (``home_file``) and the file containing the duplicate.

    Rows with a unique fingerprint cannot be duplicates and are filtered out first; the rest are compared by value.
    """
    hashed_trips = trip_values(deliveries, ["file_name"]).withColumn(
        "fingerprint", fingerprint(SOURCE_COLUMNS)
    )
    trip_window = Window.partitionBy("fingerprint", *SOURCE_COLUMNS)
    return (
        # After counting, a trip has one row per file, which bounds the window partition size.
        filter_by_keys(
            count_row_occurrences(hashed_trips),
            repeated_keys(hashed_trips, ["fingerprint"]).select("fingerprint"),
        )
        .select(
            F.min("file_name").over(trip_window).alias("home_file"),
            "file_name",
            "copies",
        )
        .selectExpr(
            "home_file", "file_name", "copies - int(file_name = home_file) AS surplus"
        )
        .where("surplus > 0")
        .groupBy("home_file", "file_name")
        .agg(
            F.sum("surplus").alias("surplus_rows"),
            F.count("*").alias("trips"),
            F.max("surplus").alias("max_copies"),
        )
    )


def find_conflicting_trip_versions(raw: DataFrame) -> DataFrame:
    """Return rides with multiple versions in staging, along with the overcounted amount.

    ``distinct_versions`` is 1 when the versions became identical only after cleaning. Rides with a
    unique key are filtered out before any row is cleaned.
    """
    valid_trips = filter_valid_trips(raw)
    duplicate_ride_keys = repeated_keys(valid_trips, _SOURCE_RIDE_KEY).select(
        *_SOURCE_RIDE_KEY
    )
    return (
        count_row_occurrences(
            clean_trips(
                filter_by_keys(distinct_trips(valid_trips), duplicate_ride_keys)
            )
        )
        .groupBy(*RIDE_KEY)
        .agg(
            F.sum("copies").alias("versions"),
            F.count("*").alias("distinct_versions"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            F.expr(
                "cast(sum(copies * total_amount) - max(total_amount) AS decimal(30,2)) AS overcounted_amount"
            ),
        )
        .where("versions > 1")
    )


def filter_billed_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a complete ride key and a nonzero total, whether or not they are valid."""
    return raw.where(
        "vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
        " AND pu_location_id > 0 AND do_location_id > 0 AND total_amount != 0"
    )


def to_payments(billed_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert billed rows to payments with a ride key, payment type, absolute ``amount`` and ``is_reversal`` flag."""
    return (
        clean_trips(billed_rows, extra_cols)
        .where("total_amount != 0")
        .selectExpr(
            *extra_cols,
            *RIDE_KEY,
            "payment_type_id",
            "abs(total_amount) AS amount",
            "total_amount < 0 AS is_reversal"
        )
    )


def match_reversals(raw: DataFrame) -> DataFrame:
    """Return the reversal count, charge count and cancelled amount for each reversed ride and amount.

    Staging drops a reversal but keeps its charge, so revenue is overstated by ``cancelled_amount``.
    """
    billed_rows = filter_billed_rows(raw)
    reversed_ride_keys = (
        billed_rows.where("total_amount < 0").select(*_SOURCE_RIDE_KEY).distinct()
    )
    return (
        to_payments(filter_by_keys(distinct_trips(billed_rows), reversed_ride_keys))
        .groupBy(*RIDE_KEY, "amount")
        .agg(
            F.expr("count_if(is_reversal) AS reversals"),
            F.expr("count_if(NOT is_reversal) AS charges"),
        )
        .where("reversals > 0")
        .selectExpr(
            "*",
            "cast(amount * least(reversals, charges) AS decimal(30,2)) AS cancelled_amount",
        )
    )


def compute_net_revenue(raw: DataFrame, year: int) -> DataFrame:
    """Compute booked and net revenue per month and vendor.

    Each reversal cancels one fact row with the same ride key and amount. Of a ride's remaining rows, only
    the largest amount counts toward ``net_amount``; the rest count toward ``repeated_amount``.
    """
    billed_rows = filter_billed_rows(raw).where(F.year("tpep_pickup_datetime") == year)
    return (
        to_payments(
            distinct_trips(billed_rows).withColumn("is_fact", is_valid()), "is_fact"
        )
        .groupBy(*RIDE_KEY, "amount")
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if("is_reversal").alias("reversals"),
        )
        .where("facts > 0")
        .groupBy(*RIDE_KEY)
        .agg(
            F.expr("sum(amount * facts) AS booked"),
            F.expr("sum(amount * least(facts, reversals)) AS reversed"),
            F.expr("max(if(facts > reversals, amount, 0)) AS net"),
        )
        .groupBy(F.month("pickup_datetime").alias("trip_month"), "vendor_id")
        .agg(
            exact_sum("booked").alias("booked_amount"),
            exact_sum("reversed").alias("reversed_amount"),
            exact_sum(F.expr("booked - reversed - net")).alias("repeated_amount"),
            exact_sum("net").alias("net_amount"),
        )
    )


def diff_revisions(originals: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between a file revision and its previous version.

    A small lookup table maps each version to its comparisons and its side in each (before or after), so all
    comparisons share one aggregation. Files that were never republished are not read.
    """
    comparison_lookup = materialize(
        revisions.select("file_name", "revision")
        .distinct()
        .selectExpr(
            "*",
            "lag(revision, 1, 0) OVER (PARTITION BY file_name ORDER BY revision) AS previous",
        )
        .selectExpr(
            "file_name",
            "revision AS compared",
            "stack(2, previous, false, revision, true) AS (revision, is_after)",
        )
    )
    revised_files = [
        name for (name,) in comparison_lookup.select("file_name").distinct().collect()
    ]
    return (
        originals.where(F.col("file_name").isin(revised_files))
        .unionByName(revisions)
        .join(comparison_lookup, ["file_name", "revision"])
        .groupBy("file_name", F.col("compared").alias("revision"), *SOURCE_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_after) AS copies_before"),
            F.expr("count_if(is_after) AS copies_after"),
        )
        .where("copies_before != copies_after")
    )
