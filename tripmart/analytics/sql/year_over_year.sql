WITH months AS (
    SELECT year(trip_date)::INT AS trip_year, month(trip_date)::INT AS trip_month, count(*) AS trips,
           list(fare_amount ORDER BY fare_amount)[count(*) // 2 + 1] AS median_fare,
           avg((payment_type_id = 1)::INT) AS card_share
    FROM (SELECT DISTINCT trip_hash, trip_date, fare_amount, payment_type_id FROM all_years
        WHERE valid AND vendor_id IS NOT NULL)
    WHERE year(trip_date) IN (SELECT source_year FROM all_years)
    GROUP BY ALL
)
SELECT months.*, months.median_fare::DOUBLE / nullif(earlier.median_fare, 0) AS fare_ratio
FROM months
LEFT JOIN months AS earlier ON earlier.trip_year = months.trip_year - 1 AND earlier.trip_month = months.trip_month
