WITH surplus AS (
    SELECT trip_hash, file_name, min(file_name) OVER (PARTITION BY trip_hash) AS home_file
    FROM all_years
    QUALIFY row_number() OVER (PARTITION BY trip_hash ORDER BY file_name) > 1
)
SELECT home_file, file_name, sum(copies)::BIGINT AS surplus_rows, count(*) AS trips, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM surplus GROUP BY ALL)
GROUP BY ALL
