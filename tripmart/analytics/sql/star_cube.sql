SELECT coalesce(month, 'all') AS trip_month, coalesce(vendor, 'all') AS vendor_name,
       coalesce(payment, 'all') AS payment_type_name, coalesce(pickup, 'all') AS pickup_location_name,
       count(*) AS trips,
       sum(COLUMNS('^(trip_distance|.*_amount|trip_duration_minutes)$'))::DECIMAL(30, 2)
FROM (
    SELECT *, strftime(trip_date, '%Y-%m') AS month, vendor_name AS vendor, payment_type_name AS payment,
           pickup_location_name AS pickup
    FROM facts
)
GROUP BY CUBE (month, vendor, payment, pickup)
HAVING count(*) > 0
