SELECT *
FROM $clean_timed_scans
WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
