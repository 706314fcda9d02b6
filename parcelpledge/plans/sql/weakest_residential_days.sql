SELECT
    * EXCLUDE (customer_type),
    (row_number() OVER (ORDER BY avg_fda_rate, day_of_week))::INT AS weakness_rank
FROM $fda_by_weekday
WHERE customer_type = 'RESIDENTIAL'
