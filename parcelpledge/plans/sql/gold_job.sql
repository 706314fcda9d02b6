SELECT 'ops_fda_report' AS report, count(*) AS row_count FROM $ops_fda_report
UNION ALL SELECT 'fda_by_weekday', count(*) FROM $fda_by_weekday
UNION ALL SELECT 'overall_fda_rate', 1
UNION ALL SELECT 'quarterly_tier', count(*) FROM $gold_quarterly_tier
UNION ALL SELECT 'monthly_tier', count(*) FROM $gold_monthly_tier
UNION ALL SELECT 'liability_correlations', count(*) FROM $liability_correlations
UNION ALL SELECT 'forecast_scorecard', 12
UNION ALL SELECT 'credit_forecast', count(*) FROM $forecast_quarter_rollup WHERE model = 'naive'
UNION ALL SELECT 'next_quarter_liability', count(*) FROM $next_quarter_liability
