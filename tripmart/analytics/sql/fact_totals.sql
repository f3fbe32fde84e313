-- Means are rounded in whole cents, since a floating-point quotient can miss a tie.
SELECT count(*) AS total_viajes, sum(1)::BIGINT AS suma_trip_count,
       (((200 * sum(trip_distance))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS distancia_promedio,
       (((200 * sum(total_amount))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2) AS monto_promedio,
       (((200 * sum(trip_duration_minutes))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
           AS duracion_promedio_min
FROM facts
