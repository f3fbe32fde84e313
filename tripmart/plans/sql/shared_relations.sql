-- The relations that the statements of all packages build on.
WITH published AS (
    SELECT if(COLUMNS(*)::VARCHAR IN ('nan', '-nan') AND typeof(COLUMNS(*)) = 'DOUBLE', NULL, COLUMNS(*))
    FROM (
        SELECT 'records', file_name, 0, * EXCLUDE (file_name) FROM trip_records
        UNION ALL
        SELECT 'revisions', * FROM trip_revisions
        UNION ALL
        SELECT 'backfill', file_name, 0, vendorId, tpepPickupDatetime, tpepDropoffDatetime, Passenger_Count,
               Trip_Distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, Payment_Type,
               fare_amount, extra, MTATax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
               congestion_surcharge, airport_fee, NULL
        FROM trip_backfill
    ) AS layouts (
        origin, file_name, revision, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee
    )
),
-- Every published row with its source values in the struct "source", beside its cleaned values.
cleaned AS (
    SELECT origin, file_name, revision,
           file_name[-15:-12]::INT AS source_year,
           file_name[-10:-9]::INT AS source_month,
           struct_pack(*COLUMNS(* EXCLUDE (origin, file_name, revision))) AS source,
           md5(concat_ws('|', UNPACK(coalesce(COLUMNS(* EXCLUDE (origin, file_name, revision))::VARCHAR, ''))))
               AS trip_hash,
           vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           CASE WHEN passenger_count BETWEEN 1 AND 8 THEN round_even(passenger_count, 0)::INT END AS passenger_count,
           CASE WHEN trip_distance >= 0 THEN trip_distance::VARCHAR::DECIMAL(20, 2) END AS trip_distance,
           CASE WHEN ratecode_id > 0 THEN round_even(ratecode_id, 0)::INT END AS rate_code_id,
           nullif(trim(store_and_fwd_flag, ' '), '') AS store_and_fwd_flag,
           CASE WHEN pu_location_id > 0 THEN pu_location_id END AS pickup_location_id,
           CASE WHEN do_location_id > 0 THEN do_location_id END AS dropoff_location_id,
           CASE WHEN payment_type > 0 THEN payment_type::INT ELSE 5 END AS payment_type_id,
           coalesce(COLUMNS('^(fare_amount|extra|mta_tax|tip_amount|tolls_amount|.*_surcharge|.*_fee)$'), 0)
               ::VARCHAR::DECIMAL(20, 2),
           coalesce(total_amount, 0)::VARCHAR::DECIMAL(20, 2) AS total_amount,
           tpep_pickup_datetime::DATE AS trip_date,
           ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)
               + if(tpep_dropoff_datetime < tpep_pickup_datetime, -300000, 300000)) // 600000 * 0.01)::DECIMAL(20, 2)
               AS trip_duration_minutes
    FROM published
),
classified AS (
    SELECT *,
           coalesce(dropoff_datetime > pickup_datetime AND pickup_location_id IS NOT NULL
               AND dropoff_location_id IS NOT NULL AND trip_distance IS NOT NULL
               AND fare_amount >= 0 AND total_amount >= 0, false) AS valid,
           {
               time_inverted: coalesce(dropoff_datetime <= pickup_datetime, false),
               negative_distance: coalesce(source.trip_distance < 0, false),
               negative_amount: coalesce(source.fare_amount < 0 OR source.total_amount < 0
                   OR source.tip_amount < 0 OR source.tolls_amount < 0, false),
               no_passenger: coalesce(source.passenger_count <= 0, false),
               missing_location: source.pu_location_id IS NULL OR source.do_location_id IS NULL
           } AS errors,
           errors != (false, false, false, false, false) AS erroneous
    FROM cleaned
),
records AS (SELECT * FROM classified WHERE origin = 'records'),
all_years AS (SELECT * FROM classified WHERE origin != 'revisions'),
newest_revisions AS (
    SELECT * FROM classified WHERE origin != 'backfill' QUALIFY revision = max(revision) OVER (PARTITION BY file_name)
),
distinct_records AS (
    SELECT DISTINCT * EXCLUDE (origin, file_name, revision, source_year, source_month, source, errors, erroneous)
    FROM records
),
staged AS (SELECT * EXCLUDE (valid) FROM distinct_records WHERE valid),
member_ids AS (
    SELECT DISTINCT 'dim_' || id_column[:-4] AS dimension, member_id
    FROM staged UNPIVOT (member_id
        FOR id_column IN (vendor_id, payment_type_id, pickup_location_id, dropoff_location_id))
),
archived_members (dimension, member_key, member_id, member_name) AS (
    SELECT 'dim_vendor', * FROM archive_dim_vendor
    UNION ALL SELECT 'dim_payment_type', * FROM archive_dim_payment_type
    UNION ALL SELECT 'dim_pickup_location', * FROM archive_dim_pickup_location
    UNION ALL SELECT 'dim_dropoff_location', * FROM archive_dim_dropoff_location
),
standard_names AS (
    SELECT dimension, member_id,
           CASE dimension
               WHEN 'dim_vendor' THEN if(member_id IN (1, 2), 'vendor_' || member_id, 'unknown_vendor')
               WHEN 'dim_payment_type' THEN if(member_id BETWEEN 1 AND 6,
                   ['credit_card', 'cash', 'no_charge', 'dispute', 'unknown', 'voided_trip'][member_id],
                   'other_payment_type')
               ELSE dimension[5:] || '_' || member_id
           END AS standard_name
    FROM (SELECT * FROM member_ids UNION SELECT dimension, member_id FROM archived_members)
),
members AS (
    SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_id)::INT AS member_key,
           member_id, standard_name AS member_name
    FROM member_ids JOIN standard_names USING (dimension, member_id)
),
held_members AS (
    SELECT * FROM archived_members
    WHERE member_key IS NOT NULL AND member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension, member_id ORDER BY member_key, member_name NULLS LAST) = 1
),
merged_members AS (
    SELECT dimension, member_key, member_id,
           if(trim(member_name, ' ') != '', member_name, standard_name) AS member_name,
           if(trim(member_name, ' ') != '', 'kept', 'updated') AS status
    FROM held_members JOIN standard_names USING (dimension, member_id)
    UNION ALL
    SELECT dimension,
           coalesce((SELECT max(member_key) FROM archived_members AS old WHERE old.dimension = members.dimension), 0)
               + row_number() OVER (PARTITION BY dimension ORDER BY member_id),
           member_id, member_name, 'inserted'
    FROM members ANTI JOIN held_members USING (dimension, member_id)
),
passenger_fields AS (
    SELECT line_no,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
           [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS reals,
           [if(text SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(text AS BIGINT), NULL) FOR text IN texts] AS integers
    FROM passenger_csv
    WHERE line_text NOT IN ('', 'PassengerId,Survived,Pclass,Name,Age,SibSp,Parch,Ticket,Fare,Remarks')
),
passengers AS (
    SELECT line_no, integers[1] AS passenger_id, try_cast(integers[2] AS INT) AS survived,
           try_cast(integers[3] AS INT) AS pclass, texts[4] AS name, reals[5] AS age,
           try_cast(integers[6] AS INT) AS sib_sp, try_cast(integers[7] AS INT) AS parch, texts[8] AS ticket,
           reals[9] AS fare, texts[10] AS remarks
    FROM passenger_fields
),
-- The facts with the ids, keys and names of their members.
facts AS (
    SELECT row_number() OVER (
               ORDER BY pickup_datetime, dropoff_datetime, vendor_id, payment_type_id, pickup_location_id,
                        dropoff_location_id, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount
           ) AS trip_key,
           staged.* REPLACE (
               trip_distance::DECIMAL(12, 2) AS trip_distance, fare_amount::DECIMAL(12, 2) AS fare_amount,
               tip_amount::DECIMAL(12, 2) AS tip_amount, tolls_amount::DECIMAL(12, 2) AS tolls_amount,
               total_amount::DECIMAL(12, 2) AS total_amount,
               trip_duration_minutes::DECIMAL(12, 2) AS trip_duration_minutes),
           month(trip_date)::INT AS trip_month,
           vendor.member_key AS vendor_key, vendor.member_name AS vendor_name,
           payment.member_key AS payment_type_key, payment.member_name AS payment_type_name,
           pickup.member_key AS pickup_location_key, pickup.member_name AS pickup_location_name,
           dropoff.member_key AS dropoff_location_key
    FROM staged
    JOIN members AS vendor ON vendor.dimension = 'dim_vendor' AND vendor.member_id = vendor_id
    JOIN members AS payment ON payment.dimension = 'dim_payment_type' AND payment.member_id = payment_type_id
    JOIN members AS pickup ON pickup.dimension = 'dim_pickup_location' AND pickup.member_id = pickup_location_id
    JOIN members AS dropoff ON dropoff.dimension = 'dim_dropoff_location' AND dropoff.member_id = dropoff_location_id
    WHERE year(trip_date) = 2025
)
