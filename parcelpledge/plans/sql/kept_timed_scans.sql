SELECT *
FROM $timed_scans
SEMI JOIN shipments USING (shipment_id)
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY scan_time, shipment_id, event_type, event_timestamp, carrier_hub, ingestion_date,
        attempt_number, attempt_result
)
