"""Demand and revenue trend reports. They take clean trips with business keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import exact_sum
from tripmart.functions.labels import CARD, vendor_label
from tripmart.operators.quantiles import MEDIAN, histogram_quantiles
from tripmart.scratch import materialize


def daily_trend(trips_df: DataFrame, year: int) -> DataFrame:
    """Return trips, revenue, 7-day average trips and year-to-date revenue per vendor name for every day of the year."""
    daily_totals_df = trips_df.groupBy("vendor_id", "trip_date").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("total_amount")
    )
    daily_totals_df = materialize(
        daily_totals_df.withColumn("vendor_name", vendor_label(F.col("vendor_id")))
    )
    date_spine_df = (
        daily_totals_df.select("vendor_name")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(make_date({year}, 1, 1), make_date({year}, 12, 31))) AS trip_date",
        )
    )
    vendor_window = "PARTITION BY vendor_name ORDER BY trip_date"
    return (
        date_spine_df.join(daily_totals_df, ["vendor_name", "trip_date"], "left")
        .groupBy("vendor_name", "trip_date")
        .agg(
            F.expr("coalesce(sum(trips), 0) AS trips"),
            exact_sum("total_amount").alias("total_amount"),
        )
        .selectExpr(
            "*",
            f"avg(trips) OVER ({vendor_window} ROWS 6 PRECEDING) AS mean_trips_7d",
            f"cast(sum(total_amount) OVER ({vendor_window}) AS decimal(30,2)) AS total_to_date",
        )
    )


def year_over_year(staged_df: DataFrame, years: list[int]) -> DataFrame:
    """Return the trip count, median fare, card share and year-over-year fare ratio per pickup month.

    Only trips with a vendor and a pickup year in ``years`` are included.
    """
    month_keys = ["trip_year", "trip_month"]
    histogram_df = materialize(
        staged_df.selectExpr(
            "*", "year(trip_date) AS trip_year", "month(trip_date) AS trip_month"
        )
        .where(F.col("vendor_id").isNotNull() & F.col("trip_year").isin(years))
        .groupBy(*month_keys, "fare_amount")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if(F.col("payment_type_id") == CARD).alias("by_card"),
        )
    )
    prior_year_window = "PARTITION BY trip_month ORDER BY trip_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        histogram_quantiles(
            histogram_df, month_keys, "fare_amount", {"median_fare": MEDIAN}
        )
        .join(
            histogram_df.groupBy(*month_keys).agg(F.sum("by_card").alias("by_card")),
            month_keys,
        )
        .selectExpr(
            *month_keys,
            "value_count AS trips",
            "median_fare",
            "by_card / value_count AS card_share",
            f"try_divide(double(median_fare), max(median_fare) OVER ({prior_year_window})) AS fare_ratio",
        )
    )


def hour_of_week_demand(trips_df: DataFrame) -> DataFrame:
    """Return the trip count, mean total amount and speed per pickup location, weekday (1 is Monday) and hour."""
    return (
        trips_df.groupBy(
            "pickup_location_id",
            F.expr("weekday(trip_date) + 1 AS day_of_week"),
            F.expr("hour(pickup_datetime) AS hour_of_day"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.expr("double(100 * sum(total_amount)) / (100 * count(*)) AS mean_total"),
            F.expr(
                "try_divide(60D * sum(trip_distance), sum(trip_duration_minutes)) AS miles_per_hour"
            ),
        )
        .selectExpr(
            "pickup_location_id",
            "day_of_week",
            "hour_of_day",
            "trips",
            "trips / sum(trips) OVER (PARTITION BY pickup_location_id) AS location_share",
            "mean_total",
            "miles_per_hour",
        )
    )


def tip_distribution(trips_df: DataFrame) -> DataFrame:
    """Bucket each vendor name's card trips by tip as a percentage of the fare, in 5-point bands capped at 50+."""
    return (
        trips_df.where(
            f"payment_type_id = {CARD} AND fare_amount > 0 AND tip_amount >= 0"
        )
        .groupBy(
            vendor_label(F.col("vendor_id")).alias("vendor_name"),
            F.expr("int(5 * least((20 * tip_amount) div fare_amount, 10)) AS band"),
        )
        .agg(F.count("*").alias("trips"), exact_sum("tip_amount").alias("tip_amount"))
        .selectExpr(
            "*", "trips / sum(trips) OVER (PARTITION BY vendor_name) AS vendor_share"
        )
    )
