WITH legs AS (
    SELECT
        shipment_id,
        is_breached,
        lag(carrier_hub) OVER route AS from_hub,
        carrier_hub AS to_hub,
        (epoch_us(scan_time) - epoch_us(lag(scan_time) OVER route)) / 3600e6 AS hours
    FROM $clean_timed_scans AS scans
    JOIN $final_shipments AS fact USING (shipment_id)
    WHERE scan_time IS NOT NULL AND carrier_hub IS NOT NULL
    WINDOW route AS (PARTITION BY shipment_id ORDER BY scan_time, event_id, carrier_hub)
)
SELECT
    from_hub,
    to_hub,
    is_breached,
    count(*) AS legs,
    count(DISTINCT shipment_id) AS shipments,
    list(hours ORDER BY hours)[ceil(count(*) / 2)::BIGINT] AS median_hours,
    list(hours ORDER BY hours)[ceil(9 * count(*) / 10)::BIGINT] AS p90_hours
FROM legs
WHERE from_hub IS NOT NULL
GROUP BY from_hub, to_hub, is_breached
