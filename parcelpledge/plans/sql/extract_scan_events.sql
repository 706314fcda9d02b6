SELECT * EXCLUDE (arrival_date, arrival_hour) FROM $stream_extract_scans
