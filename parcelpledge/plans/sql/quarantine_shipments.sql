SELECT *, 'duplicate' AS quarantine_reason
FROM shipments
QUALIFY count(*) OVER (PARTITION BY shipment_id) > 1
UNION ALL
SELECT *, 'incorrect delivery date'
FROM shipments
WHERE promised_delivery_date < booking_timestamp::DATE
