-- Scans with their time, which is null unless event_timestamp is a real ISO date and clock time.
SELECT
    *,
    CASE
        WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND event_timestamp NOT LIKE '0000%'
        THEN try_cast(event_timestamp AS TIMESTAMP)
    END AS scan_time
FROM scan_events
