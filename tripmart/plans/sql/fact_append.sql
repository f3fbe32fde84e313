SELECT *, false AS appended FROM archive_facts
UNION ALL
SELECT trip_key + (SELECT coalesce(max(trip_key), 0) FROM archive_facts), trip_date, pickup_datetime, dropoff_datetime,
       (SELECT member_key FROM merged_members WHERE dimension = 'dim_vendor' AND member_id = vendor_id),
       (SELECT member_key FROM merged_members WHERE dimension = 'dim_payment_type' AND member_id = payment_type_id),
       (SELECT member_key FROM merged_members
           WHERE dimension = 'dim_pickup_location' AND member_id = pickup_location_id),
       (SELECT member_key FROM merged_members
           WHERE dimension = 'dim_dropoff_location' AND member_id = dropoff_location_id),
       1, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes, true
FROM facts
