-- The mean is rounded in whole cents, since a floating-point quotient can miss a tie.
SELECT payment_type_name, count(*) AS total_viajes,
       (((200 * sum(total_amount))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS promedio_total
FROM facts
GROUP BY payment_type_name
