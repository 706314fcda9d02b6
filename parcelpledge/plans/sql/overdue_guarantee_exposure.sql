SELECT
    quarter,
    service_tier,
    count(*) AS overdue_shipments,
    count(*) - count(total_billed) AS unbilled_shipments,
    coalesce(sum(total_billed), 0)::DOUBLE / 2 AS exposure,
    ($latest_booking::DATE - min(promised_delivery_date))::INT AS max_days_overdue
FROM $dated_final
WHERE is_guaranteed
    AND actual_delivery_date IS NULL
    AND promised_delivery_date < $latest_booking::DATE
    AND service_tier IS NOT NULL
GROUP BY quarter, service_tier
