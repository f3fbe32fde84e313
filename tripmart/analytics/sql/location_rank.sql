WITH RECURSIVE locations AS (
    SELECT location_id, count(*) FILTER (side = 'pickup_location_id') AS pickups,
           count(*) FILTER (side = 'dropoff_location_id') AS dropoffs
    FROM facts UNPIVOT (location_id FOR side IN (pickup_location_id, dropoff_location_id))
    GROUP BY location_id
),
moves AS (
    SELECT location_id, dropoff_location_id AS target, 0.85 * count(*) / pickups AS chance
    FROM facts JOIN locations ON location_id = pickup_location_id
    GROUP BY location_id, dropoff_location_id, pickups
    UNION ALL
    SELECT location_id, location_id, 0 FROM locations
),
walk (step, location_id, score) AS (
    SELECT 0, location_id, 1 / count(*) OVER () FROM locations
    UNION ALL
    SELECT step + 1, target, sum(score * chance) + (1 - sum(sum(score * chance)) OVER ()) / count(*) OVER ()
    FROM walk JOIN moves USING (location_id)
    WHERE step < 150
    GROUP BY step, target
)
SELECT locations.*, score FROM locations JOIN walk USING (location_id) WHERE step = 150
