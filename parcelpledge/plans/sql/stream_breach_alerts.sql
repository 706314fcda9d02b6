SELECT
    shipment_id,
    promised_delivery_date,
    first_success_time::DATE AS delivery_date,
    (delivery_date - promised_delivery_date)::INT AS days_late,
    total_billed::DOUBLE / 2 AS credit_liability
FROM $clean_shipments
JOIN $stream_first_attempts USING (shipment_id)
LEFT JOIN $clean_billing USING (shipment_id)
WHERE is_guaranteed AND delivery_date > promised_delivery_date
