SELECT
    count(*) AS total_shipments,
    count(fda) AS rated_shipments,
    count(*) FILTER (fda = 1) AS first_attempt_successes,
    100 * first_attempt_successes / nullif(rated_shipments, 0) AS fda_rate_pct
FROM $final_shipments
