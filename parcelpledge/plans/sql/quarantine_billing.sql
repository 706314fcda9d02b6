SELECT *, 'orphaned' AS quarantine_reason
FROM billing
ANTI JOIN shipments USING (shipment_id)
UNION ALL
SELECT *, 'duplicate'
FROM billing
QUALIFY count(*) OVER (PARTITION BY shipment_id) > 1
