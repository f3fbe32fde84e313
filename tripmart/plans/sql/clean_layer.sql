SELECT 'stg_trip_2025' AS table_name, count(*) AS row_count, NULL::BIGINT AS max_key,
       sum(total_amount)::DECIMAL(30, 2) AS total_amount
FROM staged
UNION ALL
SELECT dimension, count(member_key), max(member_key), NULL
FROM (VALUES ('dim_vendor'), ('dim_payment_type'), ('dim_pickup_location'), ('dim_dropoff_location'))
       AS names (dimension)
LEFT JOIN members USING (dimension)
GROUP BY dimension
UNION ALL
SELECT 'fact_trip', count(*), max(trip_key), sum(total_amount)::DECIMAL(30, 2) FROM facts
