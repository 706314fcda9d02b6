SELECT * EXCLUDE (scan_time) FROM $clean_timed_scans
