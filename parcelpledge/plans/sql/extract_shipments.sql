SELECT * EXCLUDE (file_name, line_no, line_text)
FROM $typed_shipment_lines
WHERE shipment_id IS NOT NULL
    AND booking_timestamp IS NOT NULL
    AND promised_delivery_date IS NOT NULL
