WITH frame AS $forecast_frame,
train AS (SELECT * FROM frame WHERE split = 'train'),
seasons AS (
    SELECT
        grain,
        service_tier,
        season,
        avg(seq) AS x,
        avg(actual) AS y,
        regr_sxx(actual, seq) AS sxx,
        regr_sxy(actual, seq) AS sxy
    FROM train
    GROUP BY grain, service_tier, season
),
lines AS (
    SELECT
        grain,
        service_tier,
        if(sum(sxx) > 0, sum(sxy) / sum(sxx), regr_sxy(y, x) / (1 + regr_sxx(y, x))) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM seasons
    GROUP BY grain, service_tier
),
predictions AS (
    SELECT grain, service_tier, period, actual, coalesce(y - slope * x, intercept) + slope * seq AS prediction
    FROM frame
    LEFT JOIN lines USING (grain, service_tier)
    LEFT JOIN seasons USING (grain, service_tier, season)
    WHERE split = 'test'
)
SELECT * FROM $forecast_errors
