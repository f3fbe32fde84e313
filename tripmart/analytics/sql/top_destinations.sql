SELECT trip_month, pickup_location_id,
       row_number() OVER (origin ORDER BY count(*) DESC, sum(total_amount) DESC, dropoff_location_id)::INT AS place,
       dropoff_location_id, count(*) AS trips, sum(total_amount)::DECIMAL(30, 2) AS total_amount,
       count(*) / sum(count(*)) OVER origin AS trip_share
FROM facts
GROUP BY trip_month, pickup_location_id, dropoff_location_id
WINDOW origin AS (PARTITION BY trip_month, pickup_location_id)
QUALIFY place <= 5
