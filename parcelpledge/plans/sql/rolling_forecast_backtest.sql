WITH frame AS $forecast_frame,
predictions AS (
    SELECT
        grain,
        service_tier,
        later.period,
        count(*) AS fitted_periods,
        later.actual,
        regr_intercept(earlier.actual, earlier.seq - later.seq) AS prediction
    FROM frame AS later
    JOIN frame AS earlier USING (grain, service_tier)
    WHERE earlier.seq < later.seq
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT * FROM $forecast_errors
