WITH years AS (
    SELECT source_year, count(*) AS raw_rows, count(DISTINCT source_month) = 12 AS built FROM all_years GROUP BY ALL
),
trips AS (
    SELECT DISTINCT source_year, trip_hash, pickup_location_id, total_amount,
           vendor_id IS NOT NULL AND year(trip_date) = source_year AS is_fact
    FROM all_years WHERE valid
)
SELECT source_year, raw_rows, built,
       if(built, count(trip_hash), NULL) AS staging_rows,
       if(built, count(*) FILTER (is_fact), NULL) AS fact_rows,
       if(built, count(DISTINCT pickup_location_id), NULL) AS pickup_locations,
       if(built, coalesce(sum(total_amount) FILTER (is_fact), 0), NULL)::DECIMAL(30, 2) AS total_amount
FROM years LEFT JOIN trips USING (source_year)
GROUP BY source_year, raw_rows, built
