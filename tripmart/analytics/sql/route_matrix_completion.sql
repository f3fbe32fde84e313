WITH RECURSIVE counts AS (
    SELECT pickup_location_id AS a, dropoff_location_id AS b, count(*) AS n
    FROM distinct_records
    WHERE dropoff_datetime > pickup_datetime AND trip_distance IS NOT NULL AND fare_amount >= 0 AND total_amount >= 0
    GROUP BY ALL
),
estimates (step, a, b, known, estimate) AS (
    SELECT 0, a, b, n, n::DOUBLE FROM counts WHERE a IS NOT NULL AND b IS NOT NULL
    UNION ALL
    SELECT step + 1, route.a, route.b, known,
           known + coalesce(only_a.n, 0) * estimate / sum(estimate) OVER (PARTITION BY route.a)
                 + coalesce(only_b.n, 0) * estimate / sum(estimate) OVER (PARTITION BY route.b)
    FROM estimates AS route
    LEFT JOIN counts AS only_a ON only_a.a = route.a AND only_a.b IS NULL
    LEFT JOIN counts AS only_b ON only_b.b = route.b AND only_b.a IS NULL
    WHERE step < 20
)
SELECT a AS pickup_location_id, b AS dropoff_location_id, known AS known_trips, estimate AS estimated_trips
FROM estimates WHERE step = 20
