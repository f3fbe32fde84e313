SELECT column_name, row_count, null_count
FROM (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM (SELECT source.* FROM records))
UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
WHERE null_count > 0
