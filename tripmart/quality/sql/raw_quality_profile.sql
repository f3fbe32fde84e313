WITH counts AS (
    SELECT file_name, count(*) AS rows, count(*) - count(DISTINCT source) AS duplicates,
           count(*) - count(COLUMNS(source.*)) AS 'null_\0',
           sum(COLUMNS(errors.*)::INT)::BIGINT AS '\0',
           count(*) FILTER (erroneous) AS erroneous
    FROM records
    GROUP BY file_name
)
SELECT file_name, metric, row_count, 100 * row_count / max(row_count) OVER (PARTITION BY file_name) AS pct
FROM counts UNPIVOT (row_count FOR metric IN (COLUMNS(* EXCLUDE (file_name))))
