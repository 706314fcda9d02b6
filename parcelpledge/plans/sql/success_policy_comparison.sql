WITH fanned AS $load_job,
versions AS (
    SELECT 'quarantine' AS policy, * FROM $final_shipments
    UNION ALL
    SELECT 'fanout', * FROM fanned
    UNION ALL
    SELECT 'first', * FROM fanned
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY actual_delivery_date) = 1
)
SELECT
    policy,
    service_tier,
    count(*) AS row_count,
    count(actual_delivery_date) AS delivered_rows,
    count(*) FILTER (is_breached) AS breached_rows,
    coalesce(sum(credit_liability::DECIMAL(18, 3)), 0)::DOUBLE AS total_credit_liability
FROM versions
WHERE service_tier IS NOT NULL
GROUP BY policy, service_tier
