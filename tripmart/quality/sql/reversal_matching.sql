SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges,
       (abs(total_amount) * least(reversals, charges))::DECIMAL(30, 2) AS cancelled_amount
FROM distinct_records
WHERE COLUMNS('^(vendor_id|.*_datetime|.*_location_id)$') IS NOT NULL
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, abs(total_amount)
HAVING reversals > 0
