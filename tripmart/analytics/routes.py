"""Origin-destination reports. Unless noted otherwise, they take clean trips with business keys."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import exact_sum
from tripmart.operators.quantiles import MEDIAN, histogram_quantiles
from tripmart.plans.trips import LOCATION_FAULTS, clean_trips, distinct_trips, is_valid
from tripmart.schemas import ROUTE_KEY
from tripmart.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def route_summary(trips_df: DataFrame) -> DataFrame:
    """Return the trip count, revenue, and exact distance and duration quantiles per route."""
    unpivot_expr = """stack(2,
        false, trip_distance, total_amount,
        true, trip_duration_minutes, NULL
    ) AS (timed, value, amount)"""
    histogram_df = materialize(
        trips_df.selectExpr(*ROUTE_KEY, unpivot_expr)
        .groupBy(*ROUTE_KEY, "timed", "value")
        .agg(F.count("*").alias("frequency"), F.sum("amount").alias("amount"))
    )
    quantiles_df = (
        histogram_quantiles(
            histogram_df,
            [*ROUTE_KEY, "timed"],
            "value",
            {"median": MEDIAN, "p90": Fraction(9, 10)},
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.expr("max(value_count) AS trips"),
            F.expr("max(median) FILTER (WHERE NOT timed) AS median_distance"),
            F.expr("max(median) FILTER (WHERE timed) AS median_minutes"),
            F.expr("max(p90) FILTER (WHERE timed) AS p90_minutes"),
        )
    )
    revenue_df = (
        histogram_df.where("NOT timed")
        .groupBy(*ROUTE_KEY)
        .agg(exact_sum("amount").alias("total_amount"))
    )
    return quantiles_df.join(revenue_df, list(ROUTE_KEY)).select(
        *ROUTE_KEY,
        "trips",
        "total_amount",
        "median_distance",
        "median_minutes",
        "p90_minutes",
    )


def top_destinations(trips_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent destinations per pickup location and month, breaking ties by revenue."""
    origin_window = "PARTITION BY trip_month, pickup_location_id"
    return (
        trips_df.groupBy(F.month("trip_date").alias("trip_month"), *ROUTE_KEY)
        .agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("total_amount")
        )
        .selectExpr(
            "trip_month",
            "pickup_location_id",
            f"row_number() OVER ({origin_window} ORDER BY trips DESC, total_amount DESC, dropoff_location_id) AS place",
            "dropoff_location_id",
            "trips",
            "total_amount",
            f"trips / sum(trips) OVER ({origin_window}) AS trip_share",
        )
        .where(F.col("place") <= top_n)
    )


def location_flow_balance(trips_df: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and net inflow per location and hour of day."""
    unpivot_expr = """stack(2,
        pickup_location_id, hour(pickup_datetime), false,
        dropoff_location_id, hour(dropoff_datetime), true
    ) AS (location_id, hour_of_day, arrives)"""
    return (
        trips_df.selectExpr(unpivot_expr)
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.expr("count_if(NOT arrives) AS pickups"),
            F.expr("count_if(arrives) AS dropoffs"),
        )
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
    )


def route_matrix_completion(raw_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate route volumes, including raw trips that are valid except for one missing location.

    Runs expectation-maximization on the route counts: a trip with one known endpoint is allocated
    across the routes with that endpoint, in proportion to their current estimates.
    """
    counts_df = materialize(
        clean_trips(distinct_trips(raw_df.where(is_valid(ignore=LOCATION_FAULTS))))
        .groupBy(*ROUTE_KEY)
        .count()
    )
    routes_df = counts_df.dropna().selectExpr(
        *ROUTE_KEY, "count AS known_trips", "double(count) AS estimated_trips"
    )
    for endpoint, other_endpoint in (ROUTE_KEY, ROUTE_KEY[::-1]):
        partial_routes_df = counts_df.where(f"{other_endpoint} IS NULL").selectExpr(
            endpoint, f"count AS only_{endpoint}"
        )
        routes_df = routes_df.join(partial_routes_df, endpoint, "left")
    routes_df = routes_df.fillna(0)

    allocation_expr = " + ".join(
        f"only_{endpoint} / all_{endpoint}" for endpoint in ROUTE_KEY
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            routes_df = materialize(routes_df)
        # Start with the previous iteration's last partition key to avoid every other shuffle.
        for endpoint in ROUTE_KEY if iteration % 2 else ROUTE_KEY[::-1]:
            routes_df = routes_df.withColumn(
                f"all_{endpoint}",
                F.expr(f"sum(estimated_trips) OVER (PARTITION BY {endpoint})"),
            )
        routes_df = routes_df.withColumn(
            "estimated_trips",
            F.expr(f"known_trips + estimated_trips * ({allocation_expr})"),
        )
    return routes_df.select(*ROUTE_KEY, "known_trips", "estimated_trips")
