SELECT
    shipment_id,
    count(*) AS successful_scan_count,
    min(scan_time) AS first_success_time,
    max(scan_time) AS last_success_time
FROM $kept_timed_scans
WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
GROUP BY shipment_id
HAVING count(*) > 1
