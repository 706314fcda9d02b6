-- The unquoted fields of every line of csv_lines after its file's header; empty ones are null.
SELECT
    file_name,
    line_no,
    line_text,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM csv_lines
WHERE line_no <> 1
