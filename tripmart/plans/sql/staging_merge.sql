WITH offered AS (
    SELECT (source_month + 3) // 4 AS batch_no, valid, trip_hash,
           min(batch_no) OVER (PARTITION BY trip_hash) < batch_no AS known
    FROM records
),
batches AS (
    SELECT batch_no::INT AS batch_no, count(trip_hash) AS offered_rows,
           count(*) FILTER (NOT valid) AS invalid_rows,
           count(*) FILTER (valid AND known) AS known_rows,
           count(DISTINCT trip_hash) FILTER (valid AND NOT known) AS inserted_rows,
           count(*) FILTER (valid AND NOT known) - inserted_rows AS repeated_rows
    FROM range(1, 4) AS numbers (batch_no) LEFT JOIN offered USING (batch_no)
    GROUP BY batch_no
)
SELECT *, sum(inserted_rows) OVER (ORDER BY batch_no)::BIGINT AS staging_rows FROM batches
