SELECT * EXCLUDE (file_name, line_no, line_text)
FROM $typed_billing_lines
WHERE shipment_id IS NOT NULL AND invoice_date IS NOT NULL
