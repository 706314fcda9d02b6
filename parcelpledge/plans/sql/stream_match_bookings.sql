WITH booked AS (
    SELECT shipment_id, min(booking_timestamp) AS booking_timestamp FROM shipments GROUP BY shipment_id
),
scanned AS (
    SELECT shipment_id, count(*) AS scans, max(scan_time) AS last_scan_time
    FROM $timed_scans
    WHERE shipment_id IS NOT NULL
    GROUP BY shipment_id
)
SELECT
    shipment_id,
    CASE
        WHEN scans IS NULL THEN 'awaiting_scans'
        WHEN booked.shipment_id IS NULL THEN 'awaiting_booking'
        ELSE 'matched'
    END AS status,
    booking_timestamp,
    coalesce(scans, 0) AS scan_count,
    last_scan_time
FROM booked
FULL JOIN scanned USING (shipment_id)
