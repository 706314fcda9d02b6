WITH dated AS $dated_final,
totals AS (
    SELECT region, service_tier, customer_type, month, sum(credit) AS credit
    FROM dated
    WHERE region IS NOT NULL AND service_tier IS NOT NULL AND customer_type IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        *,
        unnest(range(
            (SELECT min(dated.month) FROM dated), date_trunc('month', $latest_booking), INTERVAL 1 MONTH
        ))::DATE AS month
    FROM (SELECT DISTINCT region, service_tier, customer_type FROM totals)
),
series AS (
    SELECT *, coalesce(credit, 0)::DOUBLE AS actual, date_diff('month', $latest_booking::DATE, month) AS place
    FROM calendar
    LEFT JOIN totals USING (region, service_tier, customer_type, month)
),
lines AS (
    SELECT
        region,
        service_tier,
        customer_type,
        if(count(*) > 1, regr_slope(actual, place), 0) AS slope,
        avg(actual) - slope * avg(place) AS intercept
    FROM series
    WHERE place < -12
    GROUP BY region, service_tier, customer_type
),
predictions AS (
    SELECT
        region,
        service_tier,
        customer_type,
        strftime(month, '%Y-%m') AS period,
        actual,
        intercept + slope * place AS prediction
    FROM series
    LEFT JOIN lines USING (region, service_tier, customer_type)
    WHERE place >= -12
)
SELECT * FROM $forecast_errors
