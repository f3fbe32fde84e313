WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'archive_facts', 'trip_key', trip_key, to_json(archive_facts) FROM archive_facts
    UNION ALL
    SELECT 'archive_' || dimension, dimension[5:] || unnest(['_key', '_id']), unnest([member_key, member_id]),
           to_json(archived_members)
    FROM archived_members
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
