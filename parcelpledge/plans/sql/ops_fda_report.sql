SELECT
    quarter,
    region,
    service_tier,
    customer_type,
    count(*) AS total_shipments,
    avg(fda) AS avg_fda_rate,
    count(*) FILTER (is_breached) / count(*) AS breach_rate
FROM $dated_final
WHERE region IS NOT NULL AND service_tier IS NOT NULL AND customer_type IS NOT NULL
GROUP BY quarter, region, service_tier, customer_type
