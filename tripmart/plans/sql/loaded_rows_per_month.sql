SELECT 2025 AS source_year, month::INT AS source_month, count(file_name) AS row_count
FROM range(1, 13) AS requested (month) LEFT JOIN records ON source_month = month
GROUP BY month
