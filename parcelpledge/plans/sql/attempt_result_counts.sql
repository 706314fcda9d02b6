SELECT attempt_result, count(*) AS attempts
FROM $scans_keep_first
WHERE event_type = 'DELIVERY_ATTEMPT'
GROUP BY attempt_result
