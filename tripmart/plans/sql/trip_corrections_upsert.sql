WITH rides AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           max(revision) AS revision,
           first({payment_type_id: payment_type_id, tip_amount: tip_amount, total_amount: total_amount}
               ORDER BY revision DESC, total_amount DESC, tip_amount DESC, payment_type_id DESC) AS newest,
           first({payment_type_id: payment_type_id, tip_amount: tip_amount, total_amount: total_amount}
               ORDER BY total_amount DESC, tip_amount DESC, payment_type_id DESC) FILTER (revision = 0) AS original
    FROM classified
    WHERE origin != 'backfill' AND valid AND vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (newest, original), newest.*,
       CASE WHEN original IS NULL THEN 'inserted' WHEN original = newest THEN 'unchanged' ELSE 'updated' END AS status
FROM rides
