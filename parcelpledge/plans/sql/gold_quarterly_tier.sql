WITH shipments_by_period AS (SELECT *, quarter AS period FROM $dated_final)
SELECT * FROM $tier_measures
