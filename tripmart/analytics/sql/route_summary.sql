SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount)::DECIMAL(30, 2) AS total_amount,
       list_sort(list(trip_distance))[count(*) // 2 + 1] AS median_distance,
       list_sort(list(trip_duration_minutes))[count(*) // 2 + 1] AS median_minutes,
       list_sort(list(trip_duration_minutes))[9 * count(*) // 10 + 1] AS p90_minutes
FROM facts
GROUP BY ALL
