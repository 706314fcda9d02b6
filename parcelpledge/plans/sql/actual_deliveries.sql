SELECT shipment_id, scan_time::DATE AS actual_delivery_date FROM $successful_scans
