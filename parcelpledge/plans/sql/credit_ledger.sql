-- Every shipment's balance is worked out afresh for each day on which one of its successes, or a
-- copy of one, arrived.
WITH known AS (
    SELECT
        *,
        coalesce(
            CASE
                WHEN regexp_full_match(ingestion_date, '\d{4}-\d\d-\d\d') AND ingestion_date NOT LIKE '0000%'
                THEN try_cast(ingestion_date AS DATE)
            END,
            'infinity'
        ) AS known_on
    FROM $timed_scans
),
copies AS (
    SELECT event_id, list(known_on ORDER BY known_on)[2] AS copied_on FROM known GROUP BY event_id
),
successes AS (
    SELECT shipment_id, scan_time::DATE AS delivered_on, known_on, copied_on, count(*) AS scans
    FROM known
    LEFT JOIN copies USING (event_id)
    WHERE event_type = 'DELIVERY_ATTEMPT' AND attempt_result = 'SUCCESS'
    GROUP BY ALL
),
days AS (SELECT DISTINCT shipment_id, unnest([known_on, copied_on]) AS day FROM successes),
standing AS (
    SELECT shipment_id, day, min(delivered_on) AS delivered_on
    FROM days
    JOIN successes USING (shipment_id)
    WHERE known_on <= day AND (copied_on IS NULL OR copied_on > day)
    GROUP BY shipment_id, day
    HAVING sum(scans) = 1
),
balances AS (
    SELECT
        shipment_id,
        day,
        if(is_guaranteed AND delivered_on > promised_delivery_date, coalesce(total_billed, 0), 0)::DOUBLE / 2
            AS balance
    FROM days
    JOIN $final_shipments AS fact USING (shipment_id)
    LEFT JOIN standing USING (shipment_id, day)
    WHERE day IS NOT NULL
)
SELECT
    shipment_id,
    nullif(day, 'infinity') AS posting_date,
    if(balance = 0, 'reversal', 'credit') AS entry_type,
    balance - lag(balance, 1, 0) OVER (PARTITION BY shipment_id ORDER BY day) AS amount,
    balance
FROM balances
QUALIFY amount <> 0
