SELECT *
FROM billing
SEMI JOIN shipments USING (shipment_id)
QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1
