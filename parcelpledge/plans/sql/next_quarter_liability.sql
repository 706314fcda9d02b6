WITH frame AS (SELECT * FROM $forecast_frame WHERE grain = 'quarter'),
lines AS (
    SELECT
        service_tier,
        count(*) AS fitted_quarters,
        if(count(*) > 1, regr_slope(actual, seq), 0) AS slope,
        avg(actual) - slope * avg(seq) AS intercept
    FROM frame
    GROUP BY service_tier
),
ahead AS (
    SELECT
        *,
        (SELECT max(period[1:4]::INT * 4 + season - 1) FROM frame) + horizon AS quarter_no,
        (SELECT max(seq) FROM frame) + horizon AS place
    FROM (SELECT *, unnest([1, 2]) AS horizon FROM lines)
)
SELECT
    service_tier,
    horizon,
    (quarter_no // 4) || 'Q' || (quarter_no % 4 + 1) AS period,
    fitted_quarters,
    slope,
    intercept,
    intercept + slope * place AS prediction
FROM ahead
