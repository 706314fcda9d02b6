WITH pairs AS (
    SELECT
        service_tier,
        unnest(['fda_rate_lag1', 'breach_rate_lag1', 'guarantee_rate_lag1', 'total_shipments']) AS feature,
        unnest([fda_rate_lag1, breach_rate_lag1, guarantee_rate_lag1, total_shipments]) AS x,
        total_credit_liability AS y
    FROM $lagged_rate_features
)
SELECT
    service_tier,
    feature,
    count(x) AS pair_count,
    CASE
        WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y)
    END AS correlation
FROM pairs
GROUP BY service_tier, feature
