WITH medians AS (
    SELECT pickup_location_id, dropoff_location_id,
           list(fare_amount ORDER BY fare_amount)[count(*) // 2 + 1] AS median_fare
    FROM facts GROUP BY ALL HAVING count(*) >= 5
),
deviations AS (
    SELECT pickup_location_id, dropoff_location_id, median_fare,
           list_sort(list(abs(fare_amount - median_fare)))[count(*) // 2 + 1]::DECIMAL(12, 2) AS median_deviation
    FROM facts JOIN medians USING (pickup_location_id, dropoff_location_id) GROUP BY ALL
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       fare_amount, median_fare, median_deviation
FROM facts JOIN deviations USING (pickup_location_id, dropoff_location_id)
WHERE abs(fare_amount - median_fare) > 6 * greatest(median_deviation, 1)
