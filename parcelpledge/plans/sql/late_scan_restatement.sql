WITH deliveries AS (
    SELECT
        strftime(actual_delivery_date, '%Y-%m') AS period,
        credit,
        regexp_full_match(ingestion_date, '\d{4}-\d\d-\d\d')
            AND try_cast(ingestion_date AS DATE) IS NOT NULL
            AND left(ingestion_date, 7) > period AS is_late
    FROM $dated_final
    JOIN $successful_scans USING (shipment_id)
    WHERE actual_delivery_date IS NOT NULL
)
SELECT
    period,
    count(*) AS deliveries,
    count(*) FILTER (is_late) AS late_reported,
    coalesce(sum(credit), 0)::DOUBLE AS total_credit_liability,
    coalesce(sum(credit) FILTER (is_late), 0)::DOUBLE AS late_credit_liability
FROM deliveries
GROUP BY period
