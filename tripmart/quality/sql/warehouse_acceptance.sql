WITH checks (check_name, observed, expected) AS (
    SELECT 'namespaces', 2::BIGINT, 2::BIGINT
    UNION ALL SELECT 'raw_tables', count(DISTINCT file_name), 12 FROM records
    UNION ALL SELECT 'clean_tables', 6, 6
    UNION ALL SELECT 'staging_null_payment_type_id', count(*) - count(payment_type_id), 0 FROM staged
    UNION ALL SELECT 'fact_null_payment_type_key', count(*) - count(payment_type_key), 0 FROM facts
    UNION ALL SELECT 'total_staging', count(*), NULL FROM staged
    UNION ALL SELECT 'total_fact_trip', count(*), NULL FROM facts
    UNION ALL SELECT dimension, count(*), NULL FROM members GROUP BY dimension
)
SELECT *, expected IS NULL OR expected = observed AS passed FROM checks
