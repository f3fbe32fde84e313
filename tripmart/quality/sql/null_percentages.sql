SELECT column_name, null_pct
FROM (SELECT avg(if(COLUMNS(*) IS NULL, 100, 0)) FROM (SELECT source.* FROM records))
UNPIVOT INCLUDE NULLS (null_pct FOR column_name IN (COLUMNS(*)))
