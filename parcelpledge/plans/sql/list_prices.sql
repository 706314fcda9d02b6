-- The rows of invoiced_bookings with the amounts of their bill at list price.
WITH rated AS (
    SELECT
        invoiced_bookings.*,
        CASE WHEN weight_kg IS NOT NULL THEN
            greatest(min_rate::DECIMAL(38, 4), weight_kg::DECIMAL(20, 2) * rate_per_kg)::DOUBLE
                * pow(1.03::DOUBLE, (booking_timestamp::DATE - base_date) / 365)
        END AS freight,
        fuel_surcharge_pct,
        if(is_guaranteed, rate_card.guarantee_fee, 0)::DECIMAL(10, 2) AS guarantee_fee
    FROM invoiced_bookings
    LEFT JOIN rate_card USING (service_tier)
    LEFT JOIN fuel_index ON index_month = date_trunc('month', invoice_date)
)
SELECT
    *,
    try_cast(round(freight::DECIMAL(38, 11), 2) AS DECIMAL(10, 2)) AS base_rate,
    try_cast(round(base_rate * fuel_surcharge_pct, 2) AS DECIMAL(10, 2)) AS fuel_surcharge_amount,
    try_cast(base_rate + fuel_surcharge_amount + guarantee_fee AS DECIMAL(10, 2)) AS list_total
FROM rated
