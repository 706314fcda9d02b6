WITH errors AS (
    SELECT grain AS basis, model, absolute_percentage_error AS miss FROM $baseline_forecasts
    UNION ALL
    SELECT 'month_to_quarter', model, absolute_percentage_error FROM $forecast_quarter_rollup
    UNION ALL
    SELECT basis, unnest(['naive', 'trend', 'trend_season']), NULL
    FROM (SELECT unnest(['quarter', 'month', 'month_to_quarter']) AS basis)
),
scores AS (
    SELECT basis, model, count(miss) AS scored_rows, avg(miss) AS mape
    FROM errors
    GROUP BY basis, model
)
SELECT
    *,
    mape IS NOT NULL AND row_number() OVER (PARTITION BY basis ORDER BY round(mape, 9), model) = 1 AS is_best
FROM scores
