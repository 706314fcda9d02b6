WITH counted_bookings AS (SELECT * FROM shipments),
counted_scans AS (
    SELECT *
    FROM $kept_timed_scans
    WHERE event_type = 'DELIVERY_ATTEMPT'
    QUALIFY count(*) FILTER (attempt_result = 'SUCCESS') OVER (PARTITION BY shipment_id) <= 1
)
SELECT * FROM $assessed_bookings
