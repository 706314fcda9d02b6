WITH versions AS (
    SELECT *, count(*) AS copies
    FROM scan_events
    SEMI JOIN shipments USING (shipment_id)
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(copies) OVER (PARTITION BY event_id))::BIGINT AS id_rows, copies = 1 AS is_conflicting
FROM versions
QUALIFY id_rows > 1
