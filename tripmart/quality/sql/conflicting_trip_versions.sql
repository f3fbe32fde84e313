SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       count(*) AS versions, count(DISTINCT version) AS distinct_versions,
       min(total_amount) AS min_total, max(total_amount) AS max_total,
       (sum(total_amount) - max(total_amount))::DECIMAL(30, 2) AS overcounted_amount
FROM (SELECT * EXCLUDE (trip_hash) FROM staged) AS version
WHERE vendor_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
