-- The shipment fact with its booking periods, and its credit as an exact decimal.
SELECT
    *,
    year(booking_timestamp) || 'Q' || quarter(booking_timestamp) AS quarter,
    date_trunc('month', booking_timestamp)::DATE AS month,
    credit_liability::DECIMAL(18, 3) AS credit
FROM $final_shipments
