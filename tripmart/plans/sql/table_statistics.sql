-- Without the distinct count, which is an estimate.
WITH numbers AS (
    SELECT COLUMNS(*)::DOUBLE
    FROM (
        SELECT trip_key, trip_date - DATE '1970-01-01' AS trip_date, epoch(pickup_datetime) AS pickup_datetime,
               epoch(dropoff_datetime) AS dropoff_datetime,
               vendor_key, payment_type_key, pickup_location_key, dropoff_location_key, 1 AS trip_count,
               trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes
        FROM facts
    )
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
