WITH years AS (SELECT source_year, list(DISTINCT source_month) AS months, count(*) AS raw_rows
    FROM all_years GROUP BY ALL)
SELECT source_year, len(months)::INT AS months_present,
       coalesce(array_to_string([month FOR month IN range(1, 13) IF NOT list_contains(months, month)], ','), '')
           AS missing_months,
       raw_rows, len(months) = 12 AS ready
FROM years
