WITH violations (table_name, check_name, violating_rows) AS (
    VALUES
        ('shipments', 'primary_key', (SELECT count(*) FROM $quarantine_shipments WHERE quarantine_reason = 'duplicate')),
        ('shipments', 'shipment_id_not_null', (SELECT count(*) - count(shipment_id) FROM shipments)),
        ('shipments', 'booking_timestamp_not_null', (SELECT count(*) - count(booking_timestamp) FROM shipments)),
        ('shipments', 'promised_delivery_date_not_null', (SELECT count(*) - count(promised_delivery_date) FROM shipments)),
        ('billing', 'primary_key', (SELECT count(*) FROM $quarantine_billing WHERE quarantine_reason = 'duplicate')),
        ('billing', 'foreign_key', (SELECT count(*) FROM $quarantine_billing WHERE quarantine_reason = 'orphaned')),
        ('billing', 'shipment_id_not_null', (SELECT count(*) - count(shipment_id) FROM billing)),
        ('billing', 'invoice_date_not_null', (SELECT count(*) - count(invoice_date) FROM billing))
)
SELECT
    table_name,
    check_name,
    if(table_name = 'billing', (SELECT count(*) FROM billing), (SELECT count(*) FROM shipments)) AS checked_rows,
    violating_rows,
    violating_rows = 0 AS passed
FROM violations
