WITH pieces AS (
    SELECT hour_start, greatest(pickup_datetime, hour_start) AS since,
           least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', pickup_datetime), least(dropoff_datetime, TIMESTAMP '2026-01-01'),
                               INTERVAL 1 HOUR)) AS hour_start
        FROM facts
    )
),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY time) AS level
    FROM (SELECT hour_start, unnest([since, until]) AS time, unnest([1, -1]) AS change FROM pieces)
)
SELECT hour_start, count(*) AS active_trips, sum(epoch_us(until) - epoch_us(since)) / 1000000 AS occupied_seconds,
       any_value(peak)::BIGINT AS peak_trips
FROM pieces JOIN (SELECT hour_start, max(level) AS peak FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY hour_start
