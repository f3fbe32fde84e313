WITH counts AS (
    SELECT file_name, vendor_id, count(*) AS row_count, count(*) FILTER (erroneous) AS erroneous_rows,
           1000000 * erroneous_rows // row_count AS units, 2 * (1000000 * erroneous_rows % row_count) AS twice_the_rest
    FROM records
    GROUP BY file_name, vendor_id
)
SELECT * EXCLUDE (units, twice_the_rest),
       ((units + if(twice_the_rest = row_count, units % 2, (twice_the_rest > row_count)::INT)) * 0.0001)::DECIMAL(7, 4)
           AS error_pct
FROM counts
