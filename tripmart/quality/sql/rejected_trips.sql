SELECT file_name, source.*,
       concat_ws(',',
           if(pickup_datetime IS NULL, 'no_pickup_time', NULL),
           if(dropoff_datetime IS NULL, 'no_dropoff_time', NULL),
           if(dropoff_datetime <= pickup_datetime, 'time_inverted', NULL),
           if(pickup_location_id IS NULL, 'bad_pickup_location', NULL),
           if(dropoff_location_id IS NULL, 'bad_dropoff_location', NULL),
           if(trip_distance IS NULL, 'bad_distance', NULL),
           if(fare_amount < 0, 'negative_fare', NULL),
           if(total_amount < 0, 'negative_total', NULL)) AS reasons
FROM records
WHERE NOT valid
