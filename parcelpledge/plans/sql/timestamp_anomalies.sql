WITH kept AS $kept_timed_scans
SELECT * EXCLUDE (scan_time), NULL::TIMESTAMP AS booking_timestamp, 'future' AS anomaly_reason
FROM kept
WHERE scan_time > (SELECT max(shipments.booking_timestamp) FROM shipments)
UNION
SELECT * EXCLUDE (scan_time), NULL, 'unreadable'
FROM kept
WHERE scan_time IS NULL AND event_timestamp IS NOT NULL
UNION
SELECT scans.* EXCLUDE (scan_time), booking_timestamp, 'pre_booking'
FROM $timed_scans AS scans
JOIN shipments USING (shipment_id)
WHERE scan_time < booking_timestamp
