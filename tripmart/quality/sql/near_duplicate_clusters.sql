WITH RECURSIVE links AS (
    SELECT a.trip_key, b.trip_key AS other
    FROM facts AS a JOIN facts AS b USING (vendor_id, pickup_location_id, dropoff_location_id)
    WHERE a.trip_key != b.trip_key
      AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 60000000
      AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 60000000
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.trip_key, links.other FROM reachable JOIN links ON reachable.other = links.trip_key
)
SELECT vendor_id, pickup_location_id, dropoff_location_id,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       min(dropoff_datetime) AS first_dropoff, count(*) AS members,
       (sum(total_amount) - max(total_amount))::DECIMAL(30, 2) AS overcounted_amount
FROM facts JOIN (SELECT trip_key, min(other) AS cluster FROM reachable GROUP BY ALL) USING (trip_key)
GROUP BY vendor_id, pickup_location_id, dropoff_location_id, cluster
