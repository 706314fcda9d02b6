WITH row_keys AS (
    SELECT 'shipments' AS table_name, shipment_id AS row_key FROM shipments
    UNION ALL SELECT 'billing', shipment_id FROM billing
    UNION ALL SELECT 'scan_events', event_id FROM scan_events
    UNION ALL SELECT 'final_shipments', shipment_id FROM $final_shipments
)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY row_key))::INT AS row_no, row_key
FROM row_keys
QUALIFY row_no <= 2000
