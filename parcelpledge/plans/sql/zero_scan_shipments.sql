SELECT DISTINCT shipment_id FROM shipments ANTI JOIN scan_events USING (shipment_id)
