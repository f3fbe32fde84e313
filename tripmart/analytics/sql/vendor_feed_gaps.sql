SELECT vendor_id, lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
       pickup_datetime AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM facts
QUALIFY gap_hours > 6
