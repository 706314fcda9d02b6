WITH tiered AS (SELECT * FROM $dated_final WHERE service_tier IS NOT NULL),
periods AS (
    SELECT 'quarter' AS grain, 4 AS seasons, service_tier, quarter AS period, quarter(month) AS season, credit
    FROM tiered
    WHERE month < date_trunc('quarter', $latest_booking)
    UNION ALL
    SELECT 'month', 12, service_tier, strftime(month, '%Y-%m'), month(month), credit
    FROM tiered
    WHERE month < date_trunc('month', $latest_booking)
)
SELECT
    grain,
    service_tier,
    period,
    coalesce(sum(credit), 0)::DOUBLE AS actual,
    (dense_rank() OVER (PARTITION BY grain ORDER BY period) - 1)::INT AS seq,
    if(dense_rank() OVER (PARTITION BY grain ORDER BY period DESC) <= seasons, 'test', 'train') AS split,
    season::INT AS season,
    list_transform(generate_series(1, seasons), lambda place: (place = periods.season)::INT) AS season_flags
FROM periods
GROUP BY grain, seasons, service_tier, period, periods.season
