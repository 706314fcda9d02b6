SELECT 'shipments' AS table_name, file_name, line_no, line_text AS unreadable_text
FROM $typed_shipment_lines
WHERE shipment_id IS NULL OR booking_timestamp IS NULL OR promised_delivery_date IS NULL
UNION ALL
SELECT 'billing', file_name, line_no, line_text
FROM $typed_billing_lines
WHERE shipment_id IS NULL OR invoice_date IS NULL
UNION ALL
SELECT 'scan_events', NULL, line_id, ltrim(string_agg(piece, '' ORDER BY piece_no), e' \t\r\n')
FROM $feed_pieces
WHERE NOT readable
GROUP BY line_id
