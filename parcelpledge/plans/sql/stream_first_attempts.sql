WITH counted_scans AS $timed_scans,
successes AS (
    SELECT shipment_id, min(scan_time) AS first_success_time
    FROM counted_scans
    WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
    GROUP BY shipment_id
)
SELECT shipment_id, event_id AS first_event_id, scan_time AS first_attempt_time, fda, first_success_time
FROM $scored_first_attempts
LEFT JOIN successes USING (shipment_id)
WHERE shipment_id IS NOT NULL
