WITH versions AS (
    SELECT false AS after, trip_hash, trip_date, vendor_id, total_amount FROM facts
    UNION
    SELECT true, trip_hash, trip_date, vendor_id, total_amount
    FROM newest_revisions WHERE valid AND vendor_id IS NOT NULL AND year(trip_date) = 2025
)
SELECT month(trip_date)::INT AS trip_month, vendor_id,
       count(*) FILTER (NOT after) AS trips_before, count(*) FILTER (after) AS trips_after,
       sum(if(after, 0, total_amount))::DECIMAL(30, 2) AS total_before,
       sum(if(after, total_amount, 0))::DECIMAL(30, 2) AS total_after
FROM versions
GROUP BY ALL
