WITH csv_lines AS (SELECT * FROM shipment_csv)
SELECT
    fields[1] AS shipment_id,
    CASE
        WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(fields[2] AS TIMESTAMP)
    END AS booking_timestamp,
    CASE
        WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') THEN try_cast(fields[3] AS DATE)
    END AS promised_delivery_date,
    fields[4] AS region,
    fields[5] AS customer_type,
    fields[6] AS service_tier,
    coalesce(fields[7] = 't', false) AS is_guaranteed,
    CASE
        WHEN regexp_full_match(fields[8], '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(fields[8] AS DECIMAL(10, 2))
    END AS weight_kg,
    file_name,
    line_no,
    line_text
FROM $csv_fields
