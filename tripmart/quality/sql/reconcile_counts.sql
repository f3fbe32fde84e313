WITH stages (stage, row_count, amount) AS (
    SELECT 'raw', count(*), sum(total_amount) FROM records
    UNION ALL SELECT 'duplicate', count(*), sum(total_amount)
              FROM (SELECT total_amount FROM records QUALIFY row_number() OVER (PARTITION BY trip_hash) > 1)
    UNION ALL SELECT 'invalid', count(*), sum(total_amount) FROM distinct_records WHERE NOT valid
    UNION ALL SELECT 'staging', count(*), sum(total_amount) FROM staged
    UNION ALL SELECT 'null_vendor', count(*), sum(total_amount) FROM staged WHERE vendor_id IS NULL
    UNION ALL SELECT 'out_of_year', count(*), sum(total_amount) FROM staged
              WHERE vendor_id IS NOT NULL AND year(trip_date) != 2025
    UNION ALL SELECT 'fact', count(*), sum(total_amount) FROM facts
)
SELECT stage, row_count, coalesce(amount, 0)::DECIMAL(30, 2) AS total_amount FROM stages
