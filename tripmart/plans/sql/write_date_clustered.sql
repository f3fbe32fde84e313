SELECT trip_date, date_trunc('month', trip_date)::DATE AS period_start, count(*) AS trips,
       sum(total_amount)::DECIMAL(30, 2) AS total_amount
FROM facts
GROUP BY trip_date
