WITH waits AS (
    SELECT arrival.dropoff_location_id AS location_id,
           (epoch_us(departure.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) / 1000000 AS seconds
    FROM facts AS arrival
    ASOF LEFT JOIN facts AS departure
      ON departure.vendor_id = arrival.vendor_id AND departure.pickup_location_id = arrival.dropoff_location_id
     AND arrival.dropoff_datetime <= departure.pickup_datetime
)
SELECT location_id, count(*) AS dropoffs, count(*) FILTER (seconds <= 3600) AS matched_dropoffs,
       avg(seconds) FILTER (seconds <= 3600) AS mean_wait_seconds
FROM waits
GROUP BY location_id
