WITH bookings AS $quarantine_shipments,
bills AS $quarantine_billing,
scans AS $quarantine_scan_events,
anomalies AS $timestamp_anomalies
SELECT *
FROM (
    VALUES
        ('duplicate_shipments', (SELECT count(*) FROM bookings WHERE quarantine_reason = 'duplicate')),
        ('bad_date_shipments', (SELECT count(*) FROM bookings WHERE quarantine_reason <> 'duplicate')),
        ('orphaned_billing', (SELECT count(*) FROM bills WHERE quarantine_reason = 'orphaned')),
        ('duplicate_billing', (SELECT count(*) FROM bills WHERE quarantine_reason = 'duplicate')),
        ('orphaned_scans', (SELECT count(*) FROM scans WHERE quarantine_reason = 'orphaned')),
        ('duplicate_scans', (SELECT count(*) FROM scans WHERE quarantine_reason = 'duplicate')),
        ('future_scans', (SELECT count(*) FROM anomalies WHERE anomaly_reason = 'future')),
        ('pre_booking_scans', (SELECT count(*) FROM anomalies WHERE anomaly_reason = 'pre_booking')),
        ('unreadable_scans', (SELECT count(*) FROM anomalies WHERE anomaly_reason = 'unreadable')),
        ('conflicting_scans', (SELECT count(*) FROM $duplicate_scan_conflicts WHERE is_conflicting)),
        ('invalid_attempt_results', (SELECT count(*) FROM $invalid_attempt_results)),
        ('zero_scan_shipments', (SELECT count(*) FROM $zero_scan_shipments)),
        ('double_delivered_shipments', (SELECT count(*) FROM $double_delivered_shipments))
) AS checks (check_name, findings)
