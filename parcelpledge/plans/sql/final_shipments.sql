WITH counted_bookings AS $clean_shipments,
counted_scans AS (
    SELECT *
    FROM $clean_timed_scans
    WHERE event_type = 'DELIVERY_ATTEMPT'
    QUALIFY count(*) FILTER (attempt_result = 'SUCCESS') OVER (PARTITION BY shipment_id) <= 1
)
SELECT * FROM $assessed_bookings
