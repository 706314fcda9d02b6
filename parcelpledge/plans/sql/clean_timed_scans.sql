SELECT *
FROM (SELECT * FROM $timed_scans QUALIFY count(event_id) OVER (PARTITION BY event_id) <= 1)
SEMI JOIN shipments USING (shipment_id)
