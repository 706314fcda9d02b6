SELECT
    dayname(first_attempt_date) AS day_of_week,
    customer_type,
    count(*) AS total_shipments,
    avg(fda) AS avg_fda_rate
FROM $final_shipments
WHERE first_attempt_date IS NOT NULL AND customer_type IS NOT NULL
GROUP BY day_of_week, customer_type
