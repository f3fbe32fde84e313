WITH reversals AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           -total_amount AS total_amount, count(*) AS reversals
    FROM distinct_records
    WHERE total_amount < 0
    GROUP BY ALL
),
charges AS (
    SELECT trip_month, vendor_id, total_amount,
           (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id) AS ride,
           row_number() OVER (PARTITION BY ride, total_amount) <= coalesce(reversals, 0) AS cancelled
    FROM facts
    LEFT JOIN reversals
        USING (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount)
    WHERE total_amount > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ride ORDER BY cancelled, total_amount DESC) AS place FROM charges)
SELECT trip_month, vendor_id, sum(total_amount)::DECIMAL(30, 2) AS booked_amount,
       sum(if(cancelled, total_amount, 0))::DECIMAL(30, 2) AS reversed_amount,
       sum(if(NOT cancelled AND place > 1, total_amount, 0))::DECIMAL(30, 2) AS repeated_amount,
       sum(if(NOT cancelled AND place = 1, total_amount, 0))::DECIMAL(30, 2) AS net_amount
FROM ranked
GROUP BY ALL
