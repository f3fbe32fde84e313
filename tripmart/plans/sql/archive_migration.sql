WITH ids AS (SELECT dimension, member_key, min(member_id) AS id FROM archived_members GROUP BY ALL),
assessed AS (
    SELECT *,
           (SELECT id FROM ids WHERE dimension = 'dim_vendor' AND member_key = vendor_key) AS vendor_id,
           (SELECT id FROM ids WHERE dimension = 'dim_payment_type' AND member_key = payment_type_key)
               AS payment_type_id,
           (SELECT id FROM ids WHERE dimension = 'dim_pickup_location' AND member_key = pickup_location_key)
               AS pickup_location_id,
           (SELECT id FROM ids WHERE dimension = 'dim_dropoff_location' AND member_key = dropoff_location_key)
               AS dropoff_location_id
    FROM (SELECT DISTINCT * FROM archive_facts)
),
judged AS (
    SELECT *,
           CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
                WHEN list_count([vendor_id, payment_type_id, pickup_location_id, dropoff_location_id]) < 4
                    THEN 'unknown_member'
                ELSE 'migrated' END AS status,
           if(status = 'migrated', 1, NULL) AS one
    FROM assessed
)
SELECT trip_key AS old_trip_key, status, pickup_datetime::DATE AS trip_date, pickup_datetime, dropoff_datetime,
       vendor_id, payment_type_id, pickup_location_id, dropoff_location_id,
       one * dense_rank() OVER (PARTITION BY status ORDER BY vendor_id)::INT AS vendor_key,
       one * dense_rank() OVER (PARTITION BY status ORDER BY payment_type_id)::INT AS payment_type_key,
       one * dense_rank() OVER (PARTITION BY status ORDER BY pickup_location_id)::INT AS pickup_location_key,
       one * dense_rank() OVER (PARTITION BY status ORDER BY dropoff_location_id)::INT AS dropoff_location_key,
       one AS trip_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes
FROM judged
