WITH held AS (SELECT source_month, total_amount FROM records WHERE source_month <= 4),
stored AS (
    SELECT *, 'skipped' AS action FROM held
    UNION ALL
    SELECT source_month, total_amount, 'loaded' FROM newest_revisions ANTI JOIN held USING (source_month)
)
SELECT month::INT AS source_month, coalesce(any_value(action), 'absent') AS action, count(action) AS row_count,
       coalesce(sum(total_amount), 0)::DECIMAL(30, 2) AS total_amount
FROM range(1, 13) AS requested (month) LEFT JOIN stored ON source_month = month
GROUP BY month
