SELECT count(*) AS row_count, count(*) - count(DISTINCT source) AS duplicates FROM records
