SELECT pickup_location_id, isodow(trip_date)::INT AS day_of_week, hour(pickup_datetime)::INT AS hour_of_day,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS location_share,
       (100 * sum(total_amount))::BIGINT / (100 * count(*)) AS mean_total,
       60 * sum(trip_distance)::DOUBLE / nullif(sum(trip_duration_minutes), 0) AS miles_per_hour
FROM facts
GROUP BY pickup_location_id, day_of_week, hour_of_day
