SELECT trip_key, trip_date, pickup_datetime, dropoff_datetime, 1 AS trip_count,
       trip_distance, total_amount, trip_duration_minutes
FROM facts
