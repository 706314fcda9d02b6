WITH objects AS MATERIALIZED (
    SELECT line_id, piece FROM $feed_pieces WHERE readable AND piece LIKE '{%'
)
SELECT
    piece ->> 'event_id' AS event_id,
    piece ->> 'shipment_id' AS shipment_id,
    piece ->> 'event_type' AS event_type,
    piece ->> 'event_timestamp' AS event_timestamp,
    piece ->> 'carrier_hub' AS carrier_hub,
    piece ->> 'ingestion_date' AS ingestion_date,
    CASE
        WHEN json_type(piece, '/attempt_number') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(piece ->> 'attempt_number' AS INT)
    END AS attempt_number,
    piece ->> 'attempt_result' AS attempt_result,
    arrived_at::DATE AS arrival_date,
    hour(arrived_at)::INT AS arrival_hour
FROM objects
JOIN scan_feed USING (line_id)
