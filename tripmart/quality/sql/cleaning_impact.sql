WITH pairs AS (
    SELECT unnest(['passenger_count', 'trip_distance', 'rate_code_id', 'pickup_location_id', 'dropoff_location_id',
                   'payment_type_id', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                   'improvement_surcharge', 'congestion_surcharge', 'airport_fee', 'cbd_congestion_fee',
                   'total_amount']) AS column_name,
           unnest([source.passenger_count, source.trip_distance, source.ratecode_id, source.pu_location_id,
                   source.do_location_id, source.payment_type, source.fare_amount, source.extra, source.mta_tax,
                   source.tip_amount, source.tolls_amount, source.improvement_surcharge, source.congestion_surcharge,
                   source.airport_fee, source.cbd_congestion_fee, source.total_amount])::VARCHAR AS before,
           unnest([passenger_count, trip_distance, rate_code_id, pickup_location_id, dropoff_location_id,
                   payment_type_id, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                   congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount])::DOUBLE::VARCHAR AS after
    FROM records
    UNION ALL
    SELECT 'store_and_fwd_flag', source.store_and_fwd_flag, store_and_fwd_flag FROM records
)
SELECT column_name,
       count(*) FILTER (before IS NOT NULL AND after IS NULL) AS nulled_rows,
       count(*) FILTER (before IS NULL AND after IS NOT NULL) AS defaulted_rows,
       count(*) FILTER (before != after) AS altered_rows,
       count(*) FILTER (before IS NOT DISTINCT FROM after) AS unchanged_rows
FROM pairs
GROUP BY column_name
