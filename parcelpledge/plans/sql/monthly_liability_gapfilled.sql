WITH totals AS (
    SELECT service_tier, month, coalesce(sum(credit), 0) AS credit
    FROM $dated_final
    WHERE service_tier IS NOT NULL
    GROUP BY service_tier, month
),
calendar AS (
    SELECT
        service_tier,
        unnest((SELECT generate_series(min(totals.month), max(totals.month), INTERVAL 1 MONTH) FROM totals))::DATE AS month
    FROM (SELECT DISTINCT service_tier FROM totals)
)
SELECT
    service_tier,
    strftime(month, '%Y-%m') AS period,
    coalesce(credit, 0)::DOUBLE AS total_credit_liability,
    credit IS NULL AS is_gap,
    (sum(credit) OVER (PARTITION BY service_tier))::DOUBLE AS tier_total
FROM calendar
LEFT JOIN totals USING (service_tier, month)
