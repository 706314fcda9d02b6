-- Each shipment's first attempt among counted_scans, with its score.
SELECT
    *,
    CASE
        WHEN attempt_result = 'SUCCESS' THEN 1
        WHEN attempt_result IN ('FAILED_NO_ONE_HOME', 'FAILED_NO_ACCESS', 'FAILED_REFUSED') THEN 0
    END AS fda
FROM counted_scans
WHERE event_type = 'DELIVERY_ATTEMPT'
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY scan_time, event_id, attempt_result, event_timestamp, carrier_hub, ingestion_date,
        attempt_number
)
