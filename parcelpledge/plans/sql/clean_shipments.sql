SELECT *
FROM shipments
QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1
    AND promised_delivery_date >= booking_timestamp::DATE
