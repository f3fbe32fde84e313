SELECT 'raw' AS layer, replace(file_name[:-9], '-', '_') AS table_name, count(*) AS row_count FROM records GROUP BY ALL
UNION ALL SELECT 'clean', 'stg_trip_2025', count(*) FROM staged
UNION ALL SELECT 'clean', dimension, count(*) FROM members GROUP BY ALL
UNION ALL SELECT 'clean', 'fact_trip', count(*) FROM facts
