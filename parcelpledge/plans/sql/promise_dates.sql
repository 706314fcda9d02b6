SELECT DISTINCT
    request_id,
    shipment_id,
    service_tier,
    booking_timestamp,
    booking_timestamp::DATE + transit_days + if(hour(booking_timestamp) >= cutoff_hour, 1, 0)
        AS promised_delivery_date
FROM booking_requests
LEFT JOIN rate_card USING (service_tier)
