SELECT
    carrier_hub,
    scan_time::DATE AS scan_date,
    count(*) AS scans,
    count(*) FILTER (event_type = 'DELIVERY_ATTEMPT') AS attempts,
    count(*) FILTER (event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS') AS successes
FROM $timed_scans
WHERE carrier_hub IS NOT NULL AND scan_time IS NOT NULL
GROUP BY carrier_hub, scan_date
