WITH csv_lines AS (SELECT * FROM billing_csv),
checked AS (
    SELECT
        *,
        list_transform(
            fields, lambda field: if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)'), field, NULL)
        ) AS numbers
    FROM $csv_fields
)
SELECT
    fields[1] AS shipment_id,
    CASE
        WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') THEN try_cast(fields[2] AS DATE)
    END AS invoice_date,
    try_cast(numbers[3] AS DECIMAL(10, 2)) AS base_rate,
    try_cast(numbers[4] AS DECIMAL(6, 4)) AS fuel_surcharge_pct,
    try_cast(numbers[5] AS DECIMAL(10, 2)) AS fuel_surcharge_amount,
    try_cast(numbers[6] AS DECIMAL(10, 2)) AS guarantee_fee,
    try_cast(numbers[7] AS DECIMAL(10, 2)) AS total_billed,
    file_name,
    line_no,
    line_text
FROM checked
