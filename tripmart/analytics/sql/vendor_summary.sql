-- Means are rounded in whole cents, since a floating-point quotient can miss a tie.
SELECT vendor_name, count(*) AS total_viajes,
       (((200 * sum(trip_distance))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS distancia_promedio,
       (((200 * sum(total_amount))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS monto_promedio
FROM facts
GROUP BY vendor_name
