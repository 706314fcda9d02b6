SELECT *
FROM $scans_keep_first
WHERE event_type = 'DELIVERY_ATTEMPT'
    AND coalesce(attempt_result, '')
        NOT IN ('SUCCESS', 'FAILED_NO_ONE_HOME', 'FAILED_NO_ACCESS', 'FAILED_REFUSED')
