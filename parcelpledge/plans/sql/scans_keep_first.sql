SELECT * EXCLUDE (scan_time) FROM $kept_timed_scans
