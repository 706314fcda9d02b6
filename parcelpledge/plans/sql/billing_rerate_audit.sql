WITH invoiced_bookings AS (
    SELECT bookings.*, invoice_date, total_billed
    FROM $clean_shipments AS bookings
    JOIN $clean_billing USING (shipment_id)
)
SELECT
    shipment_id,
    service_tier,
    total_billed,
    list_total AS expected_total,
    total_billed - list_total AS overcharge
FROM $list_prices
WHERE total_billed <> list_total
