"""Demand forecasting and clustering for pickup locations."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import materialize
from tripmart.session import run_concurrently

_LOCATION = "pickup_location_id"


def forecast_demand(
    trips: DataFrame, start: date, end: date, half_life_days: float = 45
) -> DataFrame:
    """Return actual, baseline and forecast daily pickups in ``[start, end)`` for each previously seen location.

    The naive ``baseline_trips`` repeats the last week. ``forecast_trips`` uses only trips before ``start``:
    it is the typical citywide count for that weekday times the location's share of all trips. The typical
    count is a weighted median, which is robust to holidays and missing vendor data. Both factors weight past
    days by exponential decay with a half-life of ``half_life_days``, so they track new or growing demand.
    """
    daily_counts = materialize(
        trips.groupBy(_LOCATION, "trip_date").agg(F.count("*").alias("trips"))
    ).withColumn("age", F.datediff(F.lit(start), "trip_date"))
    history = daily_counts.where("age > 0").withColumn(
        "weight", F.pow(0.5, F.col("age") / half_life_days)
    )

    # Each window partition holds only one row per date for a single weekday.
    city_medians = (
        history.groupBy("trip_date", F.weekday("trip_date").alias("weekday"), "weight")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "up_to_here",
            F.expr("sum(weight) OVER (PARTITION BY weekday ORDER BY trips)"),
        )
        .withColumn("in_all", F.expr("sum(weight) OVER (PARTITION BY weekday)"))
        .where("2 * up_to_here >= in_all")
        .groupBy("weekday")
        .agg(F.min("trips").alias("city_trips"))
    )
    weighted_sum = F.expr("sum(trips * weight) AS recent")
    shares = (
        history.groupBy(_LOCATION)
        .agg(weighted_sum)
        .withColumn("share", F.col("recent") / history.agg(weighted_sum).scalar())
    )
    last_week = history.where("age <= 7").selectExpr(
        _LOCATION, "weekday(trip_date) AS weekday", "trips AS baseline"
    )
    return (
        shares.withColumn(
            "trip_date", F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(1))))
        )
        .withColumn("weekday", F.weekday("trip_date"))
        .join(city_medians, "weekday", "left")
        .join(last_week, [_LOCATION, "weekday"], "left")
        .join(daily_counts.where("age <= 0"), [_LOCATION, "trip_date"], "left")
        .selectExpr(
            _LOCATION,
            "trip_date",
            "coalesce(trips, 0) AS actual_trips",
            "coalesce(baseline, 0) AS baseline_trips",
            "coalesce(share * city_trips, 0) AS forecast_trips",
        )
    )


def cluster_locations(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20, restarts: int = 4
) -> DataFrame:
    """Cluster locations by their 24 hourly pickup shares. Each cluster's id is its smallest location id.

    K-means runs to convergence from several seeds concurrently. The model with the most non-empty clusters
    is kept, with ties going to the lowest training cost.
    """
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    profiles = materialize(
        trips.groupBy(_LOCATION, F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy(_LOCATION)
        .agg(F.sum("count").alias("trips"), F.expr(f"array({shares_sql}) AS profile"))
        .where(F.col("trips") >= min_trips)
        .sortWithinPartitions(_LOCATION)
    )
    if profiles.select("profile").distinct().count() <= n_clusters:
        assignments = profiles.selectExpr(
            "*", "profile AS cluster", "0D AS squared_distance"
        )
    else:
        centers = [
            center.tolist()
            for center in _fit_best_k_means(
                profiles, n_clusters, restarts
            ).clusterCenters()
        ]
        distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term)"
        assignments = (
            profiles.withColumn("centres", F.lit(centers))
            .selectExpr(
                "*", f"transform(centres, centre -> {distance_sql}) AS distances"
            )
            .selectExpr("*", "array_min(distances) AS squared_distance")
            .selectExpr("*", "array_position(distances, squared_distance) AS cluster")
        )
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min(_LOCATION).alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        _LOCATION, "trips", "cluster_id", "squared_distance"
    )


def _fit_best_k_means(
    profiles: DataFrame, n_clusters: int, restarts: int
) -> KMeansModel:
    vectors = profiles.select(array_to_vector("profile").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, initSteps=3, tol=0.0, maxIter=300).fit(
            vectors
        )

    def score(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(
        run_concurrently(
            profiles.sparkSession, *(partial(fit, seed) for seed in range(restarts))
        ),
        key=score,
    )
