WITH frame AS $forecast_frame,
lines AS (
    SELECT
        grain,
        service_tier,
        if(count(*) > 1, regr_slope(actual, seq), 0) AS slope,
        avg(actual) - slope * avg(seq) AS intercept
    FROM frame
    WHERE split = 'train'
    GROUP BY grain, service_tier
),
predictions AS (
    SELECT grain, service_tier, period, actual, intercept + slope * seq AS prediction
    FROM frame
    LEFT JOIN lines USING (grain, service_tier)
    WHERE split = 'test'
)
SELECT * FROM $forecast_errors
