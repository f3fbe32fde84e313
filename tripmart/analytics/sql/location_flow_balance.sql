WITH departures AS (
    SELECT pickup_location_id AS location_id, hour(pickup_datetime)::INT AS hour_of_day, count(*) AS n
    FROM facts GROUP BY ALL
),
arrivals AS (
    SELECT dropoff_location_id AS location_id, hour(dropoff_datetime)::INT AS hour_of_day, count(*) AS n
    FROM facts GROUP BY ALL
)
SELECT location_id, hour_of_day, coalesce(departures.n, 0) AS pickups, coalesce(arrivals.n, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM departures FULL JOIN arrivals USING (location_id, hour_of_day)
