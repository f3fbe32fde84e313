WITH RECURSIVE kept (pass, pickup_location_id, minutes) AS (
    SELECT 0, pickup_location_id, trip_duration_minutes FROM facts
    UNION ALL
    SELECT pass + 1, pickup_location_id, minutes
    FROM kept
    WHERE pass < 10
    WINDOW location AS (PARTITION BY pickup_location_id)
    QUALIFY min(minutes) OVER location = max(minutes) OVER location
         OR abs(minutes - avg(minutes) OVER location) <= 4 * stddev_samp(minutes) OVER location
),
passes AS (
    SELECT pickup_location_id, pass, count(*) AS size, min(minutes) AS low, max(minutes) AS high,
           (100 * sum(minutes))::BIGINT / (100 * count(*)) AS mean
    FROM kept GROUP BY ALL
)
SELECT pickup_location_id, max(size) AS trips, min(size) AS kept_trips, max(low) AS min_minutes,
       min(high) AS max_minutes,
       arg_max(mean, pass) AS mean_minutes, (count(DISTINCT size) - 1)::INT AS rounds
FROM passes
GROUP BY ALL
