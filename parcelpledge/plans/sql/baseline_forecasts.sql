SELECT 'naive' AS model, * FROM $forecast_naive
UNION ALL SELECT 'trend', * FROM $forecast_trend
UNION ALL SELECT 'trend_season', * FROM $forecast_trend_season
