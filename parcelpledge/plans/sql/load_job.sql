WITH counted_bookings AS $clean_shipments,
counted_scans AS $clean_timed_scans
SELECT * FROM $assessed_bookings
