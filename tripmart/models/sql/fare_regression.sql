-- Least squares by partial regressions: the miles are first taken out of both the minutes and the fare.
WITH metered AS (
    SELECT month(trip_date)::INT AS trip_month, trip_distance::DOUBLE AS miles,
           trip_duration_minutes::DOUBLE AS minutes, fare_amount::DOUBLE AS fare
    FROM staged
    WHERE year(trip_date) = 2025 AND rate_code_id = 1 AND trip_distance > 0 AND trip_distance <= 100
      AND trip_duration_minutes <= 180 AND fare_amount > 0 AND fare_amount <= 500
),
beyond_miles AS (
    SELECT *, minutes - miles * regr_slope(minutes, miles) OVER (PARTITION BY trip_month) AS extra_minutes FROM metered
),
timed AS (SELECT *, regr_slope(fare, extra_minutes) OVER (PARTITION BY trip_month) AS per_minute FROM beyond_miles),
priced AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER (PARTITION BY trip_month) AS per_mile FROM timed
)
SELECT trip_month, count(*) AS trips, avg(fare - per_mile * miles - per_minute * minutes) AS base_fare,
       any_value(per_mile) AS per_mile, any_value(per_minute) AS per_minute,
       stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM priced
GROUP BY trip_month
