SELECT * FROM staged
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
    ORDER BY total_amount DESC, tip_amount DESC, trip_hash DESC
) = 1
