-- Feed lines cut wherever the brace depth is 0. A piece is readable if it and all before it are objects.
WITH tokenized AS (
    SELECT line_id, regexp_extract_all(line_text, '(?s)"(?:[^"\\]|\\.)*"|[^"{}]+|["{}]') AS tokens
    FROM scan_feed
),
tokens AS (
    SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenized
),
nested AS (
    SELECT
        *,
        coalesce(sum((token = '{')::INT - (token = '}')::INT) OVER (
            PARTITION BY line_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS depth
    FROM tokens
),
numbered AS (
    SELECT *, sum((depth = 0)::INT) OVER (PARTITION BY line_id ORDER BY place) AS piece_no
    FROM nested
),
pieces AS (
    SELECT line_id, piece_no, string_agg(token, '' ORDER BY place) AS piece
    FROM numbered
    GROUP BY line_id, piece_no
)
SELECT
    *,
    bool_and(regexp_full_match(piece, '[ \t\r\n]+') OR (piece LIKE '{%' AND json_valid(piece)))
        OVER (PARTITION BY line_id ORDER BY piece_no) AS readable
FROM pieces
