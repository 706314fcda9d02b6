SELECT *, if(shipment_id IN (SELECT shipment_id FROM shipments), 'valid', 'orphaned') AS route
FROM scan_events
