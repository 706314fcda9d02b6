SELECT 'quarantine_shipments' AS output_name, count(*) AS row_count, count(DISTINCT shipment_id) AS shipment_count
FROM $quarantine_shipments
UNION ALL SELECT 'quarantine_billing', count(*), count(DISTINCT shipment_id) FROM $quarantine_billing
UNION ALL SELECT 'quarantine_scan_events', count(*), count(DISTINCT shipment_id) FROM $quarantine_scan_events
UNION ALL SELECT 'clean_shipments', count(*), count(DISTINCT shipment_id) FROM $clean_shipments
UNION ALL SELECT 'clean_billing', count(*), count(DISTINCT shipment_id) FROM $clean_billing
UNION ALL SELECT 'first_attempts', count(*), count(DISTINCT shipment_id) FROM $first_attempts
UNION ALL SELECT 'actual_deliveries', count(*), count(DISTINCT shipment_id) FROM $actual_deliveries
