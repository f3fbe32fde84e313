-- Bellman-Ford: each step holds the pairs that one more leg brings strictly closer.
WITH RECURSIVE direct AS (
    SELECT pickup_location_id AS a, dropoff_location_id AS b,
           list_sort(list(trip_duration_minutes))[count(*) // 2 + 1] AS minutes
    FROM facts
    WHERE pickup_location_id != dropoff_location_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
best (a, b, minutes, legs) USING KEY (a, b) AS (
    SELECT a, b, minutes::DECIMAL(20, 2), 1 FROM direct
    UNION ALL
    SELECT best.a, direct.b, min(best.minutes + direct.minutes), min(best.legs) + 1
    FROM best
    JOIN direct ON direct.a = best.b AND direct.b != best.a
    LEFT JOIN recurring.best AS known ON known.a = best.a AND known.b = direct.b
    WHERE known.minutes IS NULL OR best.minutes + direct.minutes < known.minutes
    GROUP BY best.a, direct.b
)
SELECT a AS from_location_id, b AS to_location_id, best.minutes AS travel_minutes, legs,
       direct.minutes AS direct_minutes
FROM best LEFT JOIN direct USING (a, b)
