SELECT max(shipments.booking_timestamp) FROM shipments
