WITH medians AS (
    SELECT pickup_location_id AS pickup, dropoff_location_id AS dropoff,
           grouping(pickup_location_id, dropoff_location_id) AS level,
           list(trip_distance ORDER BY trip_distance)[count(*) // 2 + 1] AS median
    FROM records WHERE trip_distance IS NOT NULL
    GROUP BY ROLLUP (pickup_location_id, dropoff_location_id)
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       coalesce(route.median, origin.median, overall.median) AS filled_distance,
       CASE WHEN route.median IS NOT NULL THEN 'route' WHEN origin.median IS NOT NULL THEN 'pickup'
            WHEN overall.median IS NOT NULL THEN 'overall' ELSE 'none' END AS fill_level
FROM records
LEFT JOIN medians AS route
    ON route.level = 0 AND route.pickup = pickup_location_id AND route.dropoff = dropoff_location_id
LEFT JOIN medians AS origin ON origin.level = 1 AND origin.pickup = pickup_location_id
LEFT JOIN medians AS overall ON overall.level = 3
WHERE trip_distance IS NULL
