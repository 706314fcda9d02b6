SELECT
    service_tier,
    min(period) || '-01' AS start,
    list(total_credit_liability ORDER BY period) AS target,
    [(row_number() OVER (ORDER BY min(period) FILTER (NOT is_gap), service_tier) - 1)::INT] AS cat
FROM $monthly_liability_gapfilled
GROUP BY service_tier
