SELECT
    shipment_id,
    service_tier,
    promised_delivery_date,
    actual_delivery_date,
    (actual_delivery_date - promised_delivery_date)::INT AS days_late,
    coalesce(bills, 0) AS billing_rows,
    CASE billing_rows WHEN 0 THEN 'no_bill' WHEN 1 THEN 'no_amount' ELSE 'duplicate_bill' END AS cause
FROM $final_shipments
LEFT JOIN (SELECT shipment_id, count(*) AS bills FROM billing GROUP BY shipment_id) USING (shipment_id)
WHERE credit_liability IS NULL
