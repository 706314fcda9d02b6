SELECT
    shipment_id,
    row_number() OVER (
        PARTITION BY shipment_id ORDER BY scan_time, event_id, attempt_result, attempt_number
    ) AS attempt_seq,
    event_id,
    scan_time AS attempt_time,
    attempt_number,
    attempt_result
FROM $clean_timed_scans
WHERE event_type = 'DELIVERY_ATTEMPT'
