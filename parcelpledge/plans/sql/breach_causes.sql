SELECT
    quarter,
    service_tier,
    CASE
        WHEN fact.first_attempt_date > promised_delivery_date THEN 'late_first_attempt'
        WHEN attempt_result = 'FAILED_NO_ONE_HOME' THEN 'no_one_home'
        WHEN attempt_result = 'FAILED_NO_ACCESS' THEN 'no_access'
        WHEN attempt_result = 'FAILED_REFUSED' THEN 'refused'
        ELSE 'bad_reading'
    END AS cause,
    count(*) AS breaches,
    avg(actual_delivery_date - promised_delivery_date) AS avg_days_late,
    coalesce(sum(credit), 0)::DOUBLE AS total_credit_liability
FROM $dated_final AS fact
JOIN $first_attempts AS firsts USING (shipment_id)
WHERE is_breached
GROUP BY ALL
