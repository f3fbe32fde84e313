"""Distribution-based quality checks: imputation, outlier detection and drift. No approximations are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.quantiles import (
    MEDIAN,
    histogram,
    histogram_quantiles,
    bucketize_value,
)
from tripmart.operators.running import running_totals
from tripmart.schemas import FACT_MEASURE_TYPE, RIDE_KEY, ROUTE_KEY
from tripmart.scratch import fits_broadcast, materialize

DRIFT_MEASURES = ("trip_distance", "fare_amount", "trip_duration_minutes")


def impute_route_median(cleaned_trips: DataFrame) -> DataFrame:
    """Return trips with a null distance, imputed with the route median.

    Falls back to the pickup location median, then the overall median. The fallback levels are rolled up
    from the route histogram, so the trips are shuffled only once.
    """
    group_cols = ["fill_level", *ROUTE_KEY]
    distance_histogram = (
        histogram(
            cleaned_trips.where("trip_distance IS NOT NULL"), ROUTE_KEY, "trip_distance"
        )
        .selectExpr(
            """stack(3,
                if(pickup_location_id IS NULL OR dropoff_location_id IS NULL, NULL, 'route'),
                    pickup_location_id, dropoff_location_id,
                if(pickup_location_id IS NULL, NULL, 'pickup'), pickup_location_id, NULL,
                'overall', NULL, NULL
            ) AS (fill_level, pickup_location_id, dropoff_location_id)""",
            "trip_distance",
            "frequency",
        )
        .where("fill_level IS NOT NULL")
        .groupBy(*group_cols, "trip_distance")
        .agg(F.sum("frequency").alias("frequency"))
    )
    medians = materialize(
        histogram_quantiles(
            distance_histogram, group_cols, "trip_distance", {"median": MEDIAN}
        )
    )

    def get_medians(level: str, *keys: str) -> DataFrame:
        return medians.where(F.col("fill_level") == level).select(
            *keys, F.col("median").alias(level)
        )

    return (
        cleaned_trips.where("trip_distance IS NULL")
        .join(get_medians("route", *ROUTE_KEY), list(ROUTE_KEY), "left")
        .join(get_medians("pickup", "pickup_location_id"), "pickup_location_id", "left")
        .withColumn("overall", get_medians("overall").scalar())
        .selectExpr(
            *RIDE_KEY,
            "coalesce(route, pickup, overall) AS filled_distance",
            """CASE WHEN route IS NOT NULL THEN 'route' WHEN pickup IS NOT NULL THEN 'pickup'
                    WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS fill_level""",
        )
    )


def find_route_fare_outliers(
    trips: DataFrame, min_trips: int = 5, mad_threshold: int = 6
) -> DataFrame:
    """Return trips whose fare is more than ``mad_threshold`` MADs from the route median.

    The MAD (median absolute deviation) is floored at 1.00 for the comparison. The median and the MAD
    are computed from the same fare histogram. ``trips`` is scanned twice.
    """
    fare_histogram = materialize(histogram(trips, ROUTE_KEY, "fare_amount"))
    medians = materialize(
        histogram_quantiles(
            fare_histogram, ROUTE_KEY, "fare_amount", {"median_fare": MEDIAN}
        )
        .where(F.col("value_count") >= min_trips)
        .select(*ROUTE_KEY, "median_fare")
    )
    deviation_histogram = (
        fare_histogram.join(medians, list(ROUTE_KEY))
        .groupBy(
            *ROUTE_KEY,
            "median_fare",
            F.expr("abs(fare_amount - median_fare) AS difference"),
        )
        .agg(F.sum("frequency").alias("frequency"))
    )
    route_stats = materialize(
        histogram_quantiles(
            deviation_histogram,
            [*ROUTE_KEY, "median_fare"],
            "difference",
            {"median_deviation": MEDIAN},
        ).select(
            *ROUTE_KEY, "median_fare", F.col("median_deviation").cast(FACT_MEASURE_TYPE)
        )
    )
    return (
        trips.join(route_stats, list(ROUTE_KEY))
        .where(
            f"abs(fare_amount - median_fare) > {mad_threshold} * greatest(median_deviation, 1)"
        )
        .select(*RIDE_KEY, "fare_amount", "median_fare", "median_deviation")
    )


def compute_duration_limits(
    trips: DataFrame, sigma_threshold: float = 4.0, max_iterations: int = 10
) -> DataFrame:
    """Compute trip duration bounds per pickup location by iterative sigma clipping.

    The retained durations always form an interval, so two bounds per location are enough to track them.
    Every iteration aggregates the same materialized histogram, so ``trips`` is scanned only once.
    """
    location_col = "pickup_location_id"
    scaled_durations = trips.selectExpr(
        location_col, "bigint(trip_duration_minutes * 100) AS x"
    )
    duration_histogram = materialize(histogram(scaled_durations, [location_col], "x"))
    summary_exprs = ("sum(frequency) AS n", "min(x) AS low", "max(x) AS high")
    state = materialize(
        duration_histogram.groupBy(location_col)
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(
            "*",
            "n AS trips",
            "0 AS rounds",
            "0D AS mean",
            "double('infinity') AS deviation",
        )
    )
    # The state keeps its shape across iterations, so pick the join strategy from its known initial size.
    join_strategy = "broadcast" if fits_broadcast(state) else "shuffle_hash"

    # The first iteration clips nothing and only computes the moments, taken about the lower bound.
    for _ in range(max_iterations + 1):
        state = (
            duration_histogram.join(state.hint(join_strategy), location_col)
            .where(
                f"x BETWEEN low AND high AND (low = high OR abs(x - mean) <= {sigma_threshold} * deviation)"
            )
            .groupBy(
                location_col,
                "trips",
                "rounds",
                F.expr("n AS n_before"),
                F.expr("low AS origin"),
            )
            .agg(
                *map(F.expr, summary_exprs),
                F.expr("sum(frequency * double(x - low)) AS total"),
                F.expr("sum(frequency * double(x - low) * (x - low)) AS squares"),
            )
            .selectExpr(
                location_col,
                "n",
                "low",
                "high",
                "trips",
                "rounds + int(n < n_before) AS rounds",
                "origin + total / n AS mean",
                "(origin * n + total) / (100 * n) AS mean_minutes",
                "sqrt(try_divide(abs(squares - total * total / n), n - 1)) AS deviation",
            )
        )
    return state.selectExpr(
        location_col,
        "trips",
        "n AS kept_trips",
        "cast(low * 0.01 AS decimal(12,2)) AS min_minutes",
        "cast(high * 0.01 AS decimal(12,2)) AS max_minutes",
        "mean_minutes",
        "rounds",
    )


def compute_monthly_drift(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between consecutive months for each measure."""
    measure_values = trips.unpivot(
        F.month("trip_date").alias("month"), list(DRIFT_MEASURES), "measure", "value"
    )
    paired_histograms = (
        histogram(measure_values, ["measure", "month"], "value")
        .selectExpr(
            "measure",
            "value",
            "stack(2, month, frequency, 0L, month + 1, 0L, frequency) AS (trip_month, now, before)",
        )
        .groupBy("trip_month", "measure", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    bucket = bucketize_value(F.col("value"), FACT_MEASURE_TYPE)
    return (
        running_totals(
            paired_histograms,
            ["trip_month", "measure"],
            "value",
            bucket,
            ["now", "before"],
        )
        .where("now_total > 0 AND before_total > 0")
        .groupBy(
            "trip_month",
            "measure",
            F.expr("now_total AS trips"),
            F.expr("before_total AS previous_trips"),
        )
        .agg(
            F.expr(
                "max(abs(now_through / now_total - before_through / before_total)) AS max_share_gap"
            )
        )
    )
