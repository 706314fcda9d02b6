WITH monthly AS (SELECT * FROM $baseline_forecasts WHERE grain = 'month'),
predictions AS (
    SELECT
        model,
        period[1:4] || 'Q' || quarter((period || '-01')::DATE) AS quarter,
        service_tier,
        count(*)::INT AS test_months,
        sum(actual::DECIMAL(18, 3))::DOUBLE AS actual,
        coalesce(sum(prediction), 0) AS prediction
    FROM monthly
    GROUP BY ALL
)
SELECT * FROM $forecast_errors
