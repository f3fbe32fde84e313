"""Validation, deduplication and cleaning rules for raw trips.

Input rows must have the twenty source columns with their declared names and types, and NaN already
converted to null, as provided by source deliveries and the raw layer.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import cleaning
from tripmart.functions.clock import duration_minutes, in_period, year_period
from tripmart.functions.hashing import row_hash
from tripmart.functions.labels import UNKNOWN_PAYMENT
from tripmart.operators.conform import conform_to_schema
from tripmart.schemas import (
    AMOUNT_COLUMNS,
    FACT_MEASURE_TYPE,
    MEASURES,
    SOURCE_COLUMNS,
    columns,
)

RowHash = Callable[[Sequence[str]], Column]

LOCATION_FAULTS = ("bad_pickup_location", "bad_dropoff_location")

# The source columns used by the validation rules.
VALIDATION_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "fare_amount",
    "total_amount",
)


@cache
def cleaned_values() -> Mapping[str, Column]:
    """Return an expression over the source columns for each staging column except the hash."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    exprs = {
        "vendor_id": F.col("vendor_id"),
        "pickup_datetime": pickup,
        "dropoff_datetime": dropoff,
        "passenger_count": cleaning.null_outside_range(F.col("passenger_count")),
        "trip_distance": cleaning.non_negative_measure(F.col("trip_distance")),
        "rate_code_id": cleaning.positive_code(F.col("ratecode_id")),
        "store_and_fwd_flag": cleaning.blank_to_null(F.col("store_and_fwd_flag")),
        "pickup_location_id": cleaning.positive_id(F.col("pu_location_id")),
        "dropoff_location_id": cleaning.positive_id(F.col("do_location_id")),
        "payment_type_id": cleaning.default_code(
            F.col("payment_type"), UNKNOWN_PAYMENT
        ),
        **{amount: cleaning.clean_money(F.col(amount)) for amount in AMOUNT_COLUMNS},
        "trip_date": pickup.cast("date"),
        "trip_duration_minutes": duration_minutes(pickup, dropoff).cast(
            "decimal(20,2)"
        ),
    }
    return {name: expr.alias(name) for name, expr in exprs.items()}


@cache
def staging_faults() -> Mapping[str, Column]:
    """Return the predicate for each staging rejection reason. No predicate ever evaluates to null.

    The rules apply to the cleaned values, but are expressed on the source columns so that valid rows
    can be identified without casting to decimal.
    """
    return {
        "no_pickup_time": F.expr("tpep_pickup_datetime IS NULL"),
        "no_dropoff_time": F.expr("tpep_dropoff_datetime IS NULL"),
        "time_inverted": F.expr(
            "(tpep_dropoff_datetime <= tpep_pickup_datetime) IS TRUE"
        ),
        "bad_pickup_location": F.expr("(pu_location_id > 0) IS NOT TRUE"),
        "bad_dropoff_location": F.expr("(do_location_id > 0) IS NOT TRUE"),
        "bad_distance": F.expr("(trip_distance >= 0) IS NOT TRUE"),
        "negative_fare": cleaning.is_negative_money(F.col("fare_amount")),
        "negative_total": cleaning.is_negative_money(F.col("total_amount")),
    }


def is_valid(ignore: Sequence[str] = ()) -> Column:
    """Return a predicate for rows that match none of the ``staging_faults``, skipping those in ``ignore``."""
    return ~reduce(
        or_,
        (
            predicate
            for name, predicate in staging_faults().items()
            if name not in ignore
        ),
    )


def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Return the rows that pass staging validation, without cleaning them."""
    return raw.where(is_valid())


def trip_values(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the source columns, converting empty strings to null for deduplication."""
    exprs = (
        f"nullif({name}, '') AS {name}" if name == "store_and_fwd_flag" else name
        for name in SOURCE_COLUMNS
    )
    return raw.selectExpr(*keep, *exprs)


def distinct_trips(raw: DataFrame) -> DataFrame:
    """Deduplicate trips on their source columns, regardless of which file they came from."""
    return trip_values(raw).distinct()


def with_trip_hash(df: DataFrame, hash_fn: RowHash = row_hash) -> DataFrame:
    """Add ``trip_hash`` to the output of ``trip_values``."""
    return df.withColumn("trip_hash", hash_fn(SOURCE_COLUMNS))


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the ``cleaned_values``. No rows are dropped."""
    return raw.select(*keep, *cleaned_values().values())


def hash_and_clean(df: DataFrame, hash_fn: RowHash = row_hash) -> DataFrame:
    """Hash and clean the output of ``distinct_trips`` to produce the staging columns."""
    return clean_trips(with_trip_hash(df, hash_fn), keep=["trip_hash"])


def stage_trips(raw: DataFrame, hash_fn: RowHash = row_hash) -> DataFrame:
    """Build the staging rows by validating, deduplicating, hashing and cleaning the raw trips.

    Invalid rows are filtered out before the only shuffle. Deduplication compares the fixed-width source
    values, so hashing and decimal rounding run once per trip, and only for the columns that are read.
    """
    return hash_and_clean(distinct_trips(filter_valid_trips(raw)), hash_fn)


def is_fact(year: int) -> Column:
    """Return a predicate for staged trips that qualify as facts: dated in ``year``, with a non-null vendor."""
    return F.col("vendor_id").isNotNull() & in_period(
        F.col("trip_date"), *year_period(year)
    )


def find_overflow_candidates(raw: DataFrame, year: int) -> DataFrame:
    """Return the staged facts with a distance or amount near or beyond the fact table's decimal limit.

    The filter can be pushed down to use Parquet footer statistics.
    """
    threshold = 10 ** (FACT_MEASURE_TYPE.precision - FACT_MEASURE_TYPE.scale) - 1
    predicate = " OR ".join(
        f"{name} >= {threshold} OR {name} <= -{threshold}"
        for name in MEASURES
        if name in SOURCE_COLUMNS
    )
    return stage_trips(raw.where(predicate)).where(is_fact(year))


def select_fact_trips(staging_df: DataFrame, year: int) -> DataFrame:
    """Select the staged trips that qualify as facts, cast to the fact types but still with business ids."""
    return conform_to_schema(
        staging_df.where(is_fact(year)),
        columns(staging_df.schema, **dict.fromkeys(MEASURES, FACT_MEASURE_TYPE)),
    )
