WITH differences AS (
    SELECT vendor_id, payment_type_id,
           total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount - improvement_surcharge
               - congestion_surcharge - airport_fee - cbd_congestion_fee AS difference,
           count(*) OVER (PARTITION BY vendor_id, payment_type_id, difference) AS frequency
    FROM staged WHERE vendor_id IS NOT NULL
)
SELECT vendor_id, payment_type_id, count(*) AS trips,
       count(*) FILTER (difference > 0) AS over_trips, count(*) FILTER (difference < 0) AS under_trips,
       sum(difference)::DECIMAL(30, 2) AS net_difference,
       (first(difference ORDER BY frequency DESC, difference) FILTER (difference != 0))::DECIMAL(20, 2)
              AS usual_difference
FROM differences
GROUP BY ALL
