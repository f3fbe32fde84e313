"""Entry points that run each report on a directory of input tables.

Trips are cleaned on the fly. For a persisted warehouse, pass the result of ``CleanLayer.read_facts``
or ``CleanLayer.read_trips`` to the report functions instead.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.analytics import network, routes, summaries, timelines, trends
from tripmart.functions.hashing import compact_hash
from tripmart.operators.sampling import stratified_sample
from tripmart.plans import inputs, star
from tripmart.plans.inputs import BACKFILL, RECORDS, YEAR
from tripmart.plans.trips import select_fact_trips, stage_trips
from tripmart.schemas import FACT_DEFAULTS, RIDE_KEY
from tripmart.scratch import materialize


def _build_dimensions(spark: SparkSession, data_dir: str) -> star.DimensionTables:
    return star.split_members(
        materialize(star.build_members(inputs.read_valid_rows(spark, data_dir)))
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the persisted fact table with their keys, distance and total amount."""
    return summaries.preview(inputs.create_fact_table(spark, data_dir).read())


def trips_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its vendor and payment type names."""
    return summaries.trips_with_labels(inputs.trips(spark, data_dir))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, mean distance and mean total amount per vendor name."""
    return summaries.vendor_summary(inputs.trips(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean total amount per payment type name."""
    return summaries.payment_summary(inputs.trips(spark, data_dir))


def fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row count and the mean distance, total amount and duration."""
    defaults = {name: F.lit(value) for name, value in FACT_DEFAULTS.items()}
    return summaries.fact_totals(inputs.trips(spark, data_dir).withColumns(defaults))


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each dimension."""
    return summaries.dimension_counts(_build_dimensions(spark, data_dir))


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by every combination of month, vendor, payment type and pickup location."""
    return summaries.star_cube(inputs.trips(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue per vendor, with a 7-day moving average of trips and year-to-date revenue."""
    return trends.daily_trend(inputs.trips(spark, data_dir), YEAR)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly fares and card usage across all source years."""
    raw_df = inputs.deliveries(spark, data_dir, BACKFILL, RECORDS)
    years = [year for (year,) in raw_df.select("source_year").distinct().collect()]
    return trends.year_over_year(stage_trips(raw_df), years)


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, mean total amount and speed per pickup location, weekday and hour."""
    return trends.hour_of_week_demand(inputs.trips(spark, data_dir))


def tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's distribution of card tips as a percentage of the fare."""
    return trends.tip_distribution(inputs.trips(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue, and distance and duration quantiles per route."""
    return routes.route_summary(inputs.trips(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations per pickup location and month."""
    return routes.top_destinations(inputs.trips(spark, data_dir))


def location_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs and net inflow per location and hour of day."""
    return routes.location_flow_balance(inputs.trips(spark, data_dir))


def route_matrix_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate route volumes, including trips with one missing location."""
    return routes.route_matrix_completion(inputs.deliveries(spark, data_dir))


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weighted PageRank of each location."""
    return network.location_rank(inputs.trips(spark, data_dir))


def shortest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times for all connected location pairs, including those with few or no direct trips."""
    return network.shortest_travel_times(inputs.trips(spark, data_dir))


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service areas using community detection."""
    return network.location_communities(inputs.trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than six hours in which a vendor reported no pickups."""
    return timelines.vendor_feed_gaps(
        select_fact_trips(inputs.read_valid_rows(spark, data_dir), YEAR)
    )


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active trips, occupied time and peak concurrency for the year."""
    return timelines.trips_in_progress(inputs.trips(spark, data_dir), YEAR)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from a dropoff to the same vendor's next pickup at the same location."""
    return timelines.next_pickup_wait(inputs.trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of the facts that covers every month and vendor stratum."""
    output_columns = (*RIDE_KEY, "trip_distance", "total_amount")
    trips_df = select_fact_trips(inputs.staged(spark, data_dir, compact_hash), YEAR)
    facts_df = materialize(
        trips_df.selectExpr(
            "month(trip_date) AS trip_month", *output_columns, "trip_hash"
        )
    )
    sample_df = stratified_sample(
        facts_df, ["trip_month", "vendor_id"], ["trip_hash"], Fraction(1, 100)
    )
    return sample_df.drop("trip_hash").withColumnRenamed(
        "stratum_rows", "stratum_trips"
    )
