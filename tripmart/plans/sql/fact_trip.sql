SELECT trip_key, trip_date, pickup_datetime, dropoff_datetime,
       vendor_key, payment_type_key, pickup_location_key, dropoff_location_key, 1 AS trip_count,
       trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes
FROM facts
