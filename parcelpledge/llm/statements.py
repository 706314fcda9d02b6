"""Brute-force reference queries in DuckDB SQL, used to validate some of the corpus queries."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Texts are hex-encoded, with two digits per byte.
REPEATED_PASSAGES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(strlen(digits) // 2)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
    ) AS ahead
    FROM bytes
), copies AS (
    SELECT doc_id, place, byte, strlen(ahead) = 200
           AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS starts_copy
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_copy) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 99 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM copies
), runs AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
