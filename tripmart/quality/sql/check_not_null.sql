WITH required (table_name, column_name, is_null) AS (
    SELECT 'archive_facts', unnest(['trip_key', 'trip_date', 'pickup_datetime', 'dropoff_datetime', 'trip_count']),
           unnest([trip_key IS NULL, trip_date IS NULL, pickup_datetime IS NULL, dropoff_datetime IS NULL,
                   trip_count IS NULL])
    FROM archive_facts
    UNION ALL
    SELECT 'archive_' || dimension, dimension[5:] || unnest(['_key', '_id', '_name']),
           unnest([member_key IS NULL, member_id IS NULL, member_name IS NULL])
    FROM archived_members
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count, null_count = 0 AS passed
FROM required
GROUP BY table_name, column_name
