WITH used AS (
    SELECT key_column, key
    FROM archive_facts
    UNPIVOT INCLUDE NULLS (key
        FOR key_column IN (vendor_key, payment_type_key, pickup_location_key, dropoff_location_key))
),
held AS (
    SELECT DISTINCT dimension[5:] || '_key' AS key_column, member_key AS key, true AS found
    FROM archived_members WHERE member_key IS NOT NULL
),
unused AS (SELECT key_column, count(*) AS keys FROM held ANTI JOIN used USING (key_column, key) GROUP BY ALL)
SELECT key_column, count(*) - count(key) AS null_rows, count(found) AS matched_rows,
       count(key) - count(found) AS orphan_rows, count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys,
       coalesce(any_value(keys), 0) AS unused_keys, orphan_rows = 0 AS passed
FROM used LEFT JOIN held USING (key_column, key) LEFT JOIN unused USING (key_column)
GROUP BY key_column
