WITH medians AS (
    SELECT list_sort(list(COLUMNS(*)), 'ASC', 'NULLS LAST')[count(COLUMNS(*)) // 2 + 1]
    FROM (SELECT source.* FROM records)
)
SELECT * EXCLUDE (median) REPLACE (
    coalesce(passenger_count, median.passenger_count) AS passenger_count,
    coalesce(trip_distance, median.trip_distance) AS trip_distance,
    coalesce(fare_amount, median.fare_amount) AS fare_amount,
    coalesce(extra, median.extra) AS extra,
    coalesce(mta_tax, median.mta_tax) AS mta_tax,
    coalesce(tip_amount, median.tip_amount) AS tip_amount,
    coalesce(tolls_amount, median.tolls_amount) AS tolls_amount,
    coalesce(improvement_surcharge, median.improvement_surcharge) AS improvement_surcharge,
    coalesce(total_amount, median.total_amount) AS total_amount,
    coalesce(congestion_surcharge, median.congestion_surcharge) AS congestion_surcharge,
    coalesce(airport_fee, median.airport_fee) AS airport_fee,
    coalesce(cbd_congestion_fee, median.cbd_congestion_fee) AS cbd_congestion_fee
)
FROM (SELECT file_name, source.*, (SELECT medians FROM medians) AS median FROM records)
