WITH stored AS (
    SELECT 'archive_facts' AS table_name, * EXCLUDE (trip_key) FROM archive_facts
    UNION ALL
    SELECT 'fact_trip', trip_date, pickup_datetime, dropoff_datetime,
           vendor_key, payment_type_key, pickup_location_key, dropoff_location_key, 1,
           trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes
    FROM facts
),
verdicts AS (
    SELECT table_name,
           trip_count = 1 AS trip_count,
           trip_date = pickup_datetime::DATE AS trip_date,
           dropoff_datetime > pickup_datetime AS time_order,
           trip_duration_minutes * 100 = (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)
               + if(dropoff_datetime < pickup_datetime, -300000, 300000)) // 600000 AS duration,
           trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0 AS measures,
           row_number() OVER (PARTITION BY stored) = 1 AS one_row_per_trip
    FROM stored
)
SELECT table_name, check_name, count(*) AS row_count, count(*) FILTER (holds IS NOT TRUE) AS failed_rows,
       failed_rows = 0 AS passed
FROM verdicts UNPIVOT INCLUDE NULLS (holds
    FOR check_name IN (trip_count, trip_date, time_order, duration, measures, one_row_per_trip))
GROUP BY table_name, check_name
