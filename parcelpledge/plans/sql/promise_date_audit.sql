SELECT
    shipment_id,
    service_tier,
    promised_delivery_date,
    booking_timestamp::DATE + transit_days + if(hour(booking_timestamp) >= cutoff_hour, 1, 0)
        AS expected_date,
    (promised_delivery_date - expected_date)::INT AS days_off
FROM $clean_shipments
JOIN rate_card USING (service_tier)
WHERE days_off <> 0
