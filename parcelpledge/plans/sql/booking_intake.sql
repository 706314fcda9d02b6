WITH requests AS (
    SELECT *, shipment_id IS NOT NULL AND promised_delivery_date IS NOT NULL AS is_valid
    FROM $promise_dates
),
decided AS (
    SELECT
        *,
        CASE
            WHEN NOT is_valid THEN 'invalid'
            WHEN shipment_id IN (SELECT shipment_id FROM shipments UNION SELECT shipment_id FROM billing)
                THEN 'exists'
            WHEN 1 < row_number() OVER (
                PARTITION BY shipment_id, is_valid ORDER BY booking_timestamp, request_id
            ) THEN 'duplicate'
            ELSE 'inserted'
        END AS outcome
    FROM requests
)
SELECT
    request_id,
    decided.shipment_id,
    outcome,
    if(outcome = 'inserted', promised_delivery_date, NULL) AS promised_delivery_date,
    if(outcome = 'inserted', total_billed, NULL) AS total_billed
FROM decided
JOIN $rate_bookings USING (request_id)
