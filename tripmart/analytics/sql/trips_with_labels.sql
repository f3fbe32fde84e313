SELECT trip_date, vendor_name, payment_type_name,
       trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes
FROM facts
