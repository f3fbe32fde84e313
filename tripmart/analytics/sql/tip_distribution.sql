SELECT vendor_name, least(50, (10000 * tip_amount)::BIGINT // (100 * fare_amount)::BIGINT // 5 * 5)::INT AS band,
       count(*) AS trips, sum(tip_amount)::DECIMAL(30, 2) AS tip_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY vendor_name) AS vendor_share
FROM facts
WHERE payment_type_id = 1 AND fare_amount > 0 AND tip_amount >= 0
GROUP BY vendor_name, band
