WITH split_lines AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM (
        SELECT 'shipment_csv' AS table_name, * FROM shipment_csv
        UNION ALL SELECT 'billing_csv', * FROM billing_csv
    )
    WHERE line_text <> ''
),
headings AS (
    SELECT
        table_name,
        file_name,
        line_text AS header,
        generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(fields) AS column_name
    FROM split_lines
    WHERE line_no = 1
),
cells AS (
    SELECT
        headings.*,
        fields[position] AS cell,
        regexp_matches(cell, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})')
            AND NOT contains(cell[:10], '0000')
            AND try_strptime(cell[:10], ['%Y-%m-%d', '%m/%d/%Y', '%d/%m/%Y']) IS NOT NULL AS has_date,
        CASE
            WHEN fields IS NULL THEN NULL
            WHEN cell IS NULL THEN 'null'
            WHEN lower(cell) IN ('t', 'f', 'true', 'false') THEN 'boolean'
            WHEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?') THEN 'double'
            WHEN has_date AND length(cell) = 10 THEN 'date'
            WHEN has_date
                AND regexp_full_match(cell[11:], '[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?')
                THEN 'timestamp'
            ELSE 'string'
        END AS kind
    FROM headings
    LEFT JOIN split_lines AS body
        ON body.table_name = headings.table_name AND body.file_name = headings.file_name AND line_text <> header
),
types AS (
    SELECT
        table_name,
        file_name,
        position,
        list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'null') AS kinds,
        CASE
            WHEN len(kinds) = 1 THEN kinds[1]
            WHEN kinds IN (['bigint', 'double'], ['date', 'timestamp']) THEN kinds[2]
            ELSE 'string'
        END AS common_type
    FROM cells
    GROUP BY table_name, position, ROLLUP (file_name)
)
SELECT
    table_name,
    cells.file_name,
    position,
    column_name,
    count(*) FILTER (kind = 'null') AS null_count,
    count(*) FILTER (kind = 'boolean') AS boolean_count,
    count(*) FILTER (kind = 'bigint') AS bigint_count,
    count(*) FILTER (kind = 'double') AS double_count,
    count(*) FILTER (kind = 'date') AS date_count,
    count(*) FILTER (kind = 'timestamp') AS timestamp_count,
    count(*) FILTER (kind = 'string') AS string_count,
    files.common_type AS file_type,
    folders.common_type AS folder_type
FROM cells
JOIN types AS files USING (table_name, file_name, position)
JOIN (SELECT * FROM types WHERE file_name IS NULL) AS folders USING (table_name, position)
GROUP BY ALL
