WITH measures AS (
    SELECT COLUMNS('^(passenger_count|trip_distance|.*_amount|extra|mta_tax|.*_surcharge|.*_fee)$')
    FROM (SELECT source.* FROM records)
)
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
       list(value ORDER BY value NULLS LAST)[count(value) // 2 + 1] AS median_value
FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
