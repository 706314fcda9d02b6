-- The finance measures per period and tier of shipments_by_period.
SELECT
    period,
    service_tier,
    count(*) AS total_shipments,
    coalesce(sum(credit), 0)::DOUBLE AS total_credit_liability,
    count(*) FILTER (is_breached) / count(*) AS breach_rate,
    avg(is_guaranteed::INT) AS guarantee_attach_rate,
    avg(fda) AS avg_fda_rate,
    coalesce(sum(total_billed), 0)::DOUBLE AS total_billed
FROM shipments_by_period
WHERE service_tier IS NOT NULL
GROUP BY period, service_tier
