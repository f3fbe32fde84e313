WITH calendar AS (
    SELECT vendor_name, DATE '2025-01-01' + unnest(range(365))::INT AS trip_date FROM (SELECT DISTINCT vendor_name
    FROM facts)
),
days AS (
    SELECT vendor_name, trip_date, count(trip_key) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(30,
           2) AS total_amount
    FROM calendar LEFT JOIN facts USING (vendor_name, trip_date)
    GROUP BY ALL
)
SELECT *, avg(trips) OVER (by_date ROWS 6 PRECEDING) AS mean_trips_7d,
       (sum(total_amount) OVER by_date)::DECIMAL(30, 2) AS total_to_date
FROM days
WINDOW by_date AS (PARTITION BY vendor_name ORDER BY trip_date)
