SELECT
    service_tier,
    period,
    total_shipments,
    total_credit_liability,
    lag(avg_fda_rate) OVER tier AS fda_rate_lag1,
    lag(breach_rate) OVER tier AS breach_rate_lag1,
    lag(guarantee_attach_rate) OVER tier AS guarantee_rate_lag1
FROM $gold_quarterly_tier
WHERE period <> year($latest_booking) || 'Q' || quarter($latest_booking)
WINDOW tier AS (PARTITION BY service_tier ORDER BY period)
