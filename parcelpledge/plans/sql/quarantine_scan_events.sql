SELECT *, 'orphaned' AS quarantine_reason
FROM scan_events
ANTI JOIN shipments USING (shipment_id)
UNION ALL
SELECT *, 'duplicate'
FROM scan_events
QUALIFY count(event_id) OVER (PARTITION BY event_id) > 1
