SELECT file_name, date_diff('month', trip_date, make_date(source_year, source_month, 1))::INT AS months_late,
       count(*) AS row_count, count(*) FILTER (valid) AS valid_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM records
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
