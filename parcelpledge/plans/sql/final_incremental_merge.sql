WITH new_bookings AS $extract_shipments,
new_bills AS $extract_billing,
all_bookings AS (
    SELECT * FROM shipments ANTI JOIN new_bookings USING (shipment_id)
    UNION ALL SELECT * FROM new_bookings
),
all_bills AS (
    SELECT * FROM billing ANTI JOIN new_bills USING (shipment_id)
    UNION ALL SELECT * FROM new_bills
),
all_scans AS (SELECT * FROM scan_events UNION ALL SELECT * FROM $extract_scan_events),
old_state AS $final_shipments,
new_state AS (
    WITH shipments AS (SELECT * FROM all_bookings),
    billing AS (SELECT * FROM all_bills),
    scan_events AS (SELECT * FROM all_scans)
    SELECT * FROM $final_shipments
)
SELECT 'insert' AS change_type, * FROM new_state ANTI JOIN old_state USING (shipment_id)
UNION ALL
SELECT 'delete', * FROM old_state ANTI JOIN new_state USING (shipment_id)
UNION ALL
SELECT 'update', *
FROM (SELECT * FROM new_state EXCEPT SELECT * FROM old_state)
SEMI JOIN old_state USING (shipment_id)
