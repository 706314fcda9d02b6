-- Each of counted_bookings once per success among counted_scans, with bill, breach and credit.
WITH deliveries AS (
    SELECT shipment_id, scan_time::DATE AS actual_delivery_date
    FROM counted_scans
    WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
)
SELECT
    counted_bookings.*,
    fda,
    CASE WHEN firsts.shipment_id IS NOT NULL THEN fda IS NULL END AS fda_data_quality_flag,
    scan_time::DATE AS first_attempt_date,
    actual_delivery_date,
    bills.* EXCLUDE (shipment_id),
    actual_delivery_date > promised_delivery_date AS is_breached,
    if(is_guaranteed AND is_breached, total_billed::DOUBLE / 2, 0) AS credit_liability
FROM counted_bookings
LEFT JOIN $scored_first_attempts AS firsts USING (shipment_id)
LEFT JOIN deliveries USING (shipment_id)
LEFT JOIN $clean_billing AS bills USING (shipment_id)
