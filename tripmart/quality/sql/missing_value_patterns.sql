WITH patterns AS (
    SELECT file_name, [name FOR name IN json_keys(trip) IF json_type(trip, name) = 'NULL'] AS missing
    FROM (SELECT file_name, to_json(source) AS trip FROM records)
)
SELECT coalesce(array_to_string(missing, ','), '') AS missing_columns, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM records) AS pct, min(file_name) AS first_file, max(file_name) AS last_file
FROM patterns
GROUP BY missing
