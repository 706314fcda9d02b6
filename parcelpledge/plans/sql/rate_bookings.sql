WITH invoiced_bookings AS (
    SELECT DISTINCT *, booking_timestamp::DATE AS invoice_date FROM booking_requests
)
SELECT
    request_id,
    shipment_id,
    invoice_date,
    base_rate,
    fuel_surcharge_pct,
    fuel_surcharge_amount,
    guarantee_fee,
    list_total AS total_billed
FROM $list_prices
