WITH measured AS (
    SELECT trip_month, measure, value FROM facts UNPIVOT (value
        FOR measure IN (trip_distance, fare_amount, trip_duration_minutes))
),
shares AS (
    SELECT trip_month, measure,
           sum(own) OVER pair AS trips, sum(1 - own) OVER pair AS previous_trips,
           sum(own) OVER (pair ORDER BY value) / trips - sum(1 - own) OVER (pair ORDER BY value) / previous_trips AS gap
    FROM (SELECT *, 1 AS own FROM measured UNION ALL SELECT trip_month + 1, measure, value, 0 FROM measured)
    WINDOW pair AS (PARTITION BY trip_month, measure)
)
SELECT trip_month, measure, trips::BIGINT AS trips, previous_trips::BIGINT AS previous_trips,
       max(abs(gap)) AS max_share_gap
FROM shares
WHERE trips > 0 AND previous_trips > 0
GROUP BY ALL
