WITH shipments_by_period AS (SELECT *, strftime(month, '%Y-%m') AS period FROM $dated_final)
SELECT * FROM $tier_measures
