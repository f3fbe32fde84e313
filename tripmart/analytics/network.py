"""Graph analytics with locations as nodes and routes as edges. Trips are scanned once to compute edge weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.communities import modularity_communities
from tripmart.operators.graphs import page_rank, shortest_paths
from tripmart.operators.quantiles import MEDIAN, exact_quantiles
from tripmart.schemas import ROUTE_KEY
from tripmart.scratch import materialize


def _build_route_edges(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")


def location_rank(trips_df: DataFrame) -> DataFrame:
    """Return each location's trip-weighted PageRank with its pickup and dropoff counts."""
    edges_df = materialize(_build_route_edges(trips_df))
    counts_df = (
        edges_df.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("pickups"), F.sum("arriving").alias("dropoffs"))
    )
    return counts_df.join(page_rank(edges_df), "node").withColumnRenamed(
        "node", "location_id"
    )


def shortest_travel_times(trips_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between every pair of connected locations.

    Each edge (leg) is a route with at least ``min_trips`` trips, weighted by their median duration.
    """
    inter_location_df = trips_df.where("pickup_location_id != dropoff_location_id")
    edges_df = materialize(
        exact_quantiles(
            inter_location_df,
            ROUTE_KEY,
            "trip_duration_minutes",
            {"direct_minutes": MEDIAN},
        )
        .where(F.col("value_count") >= min_trips)
        .selectExpr(
            "pickup_location_id AS source",
            "dropoff_location_id AS target",
            "direct_minutes",
        )
    )
    return (
        shortest_paths(
            edges_df.selectExpr(
                "source", "target", "bigint(direct_minutes * 100) AS cost"
            )
        )
        .join(edges_df, ["source", "target"], "left")
        .selectExpr(
            "source AS from_location_id",
            "target AS to_location_id",
            "cast(cost * 0.01 AS decimal(20,2)) AS travel_minutes",
            "hops AS legs",
            "direct_minutes",
        )
    )


def location_communities(trips_df: DataFrame) -> DataFrame:
    """Group locations into modularity-based communities, each identified by its smallest location ID."""
    return modularity_communities(_build_route_edges(trips_df)).toDF(
        "location_id", "trip_ends", "community_id"
    )
