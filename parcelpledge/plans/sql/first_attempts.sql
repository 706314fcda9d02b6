SELECT
    * EXCLUDE (scan_time, fda),
    1 AS attempt_seq,
    fda IS NULL AS fda_data_quality_flag,
    fda,
    scan_time::DATE AS first_attempt_date
FROM (WITH counted_scans AS $clean_timed_scans SELECT * FROM $scored_first_attempts)
