SELECT run_no::INT AS run_no,
       count(*) FILTER (source_month > 4 * run_no - 4) AS loaded_rows,
       count(source_month) AS raw_rows,
       count(DISTINCT source_month)::INT AS raw_months,
       raw_months = 12 AS clean_built,
       if(clean_built, (SELECT count(*) FROM staged), NULL) AS staging_rows,
       if(clean_built, (SELECT count(*) FROM facts), NULL) AS fact_rows
FROM range(1, 4) AS runs (run_no) LEFT JOIN records ON source_month <= 4 * run_no
GROUP BY run_no
