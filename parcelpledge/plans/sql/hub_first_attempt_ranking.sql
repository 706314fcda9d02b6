WITH hubs AS (
    SELECT
        year(first_attempt_date) || 'Q' || quarter(first_attempt_date) AS quarter,
        carrier_hub,
        count(*) AS attempts,
        count(*) FILTER (attempt_result = 'FAILED_NO_ONE_HOME') AS no_one_home,
        count(*) FILTER (attempt_result = 'FAILED_NO_ACCESS') AS no_access,
        count(*) FILTER (attempt_result = 'FAILED_REFUSED') AS refused,
        avg(fda) AS avg_fda_rate
    FROM $first_attempts
    WHERE carrier_hub IS NOT NULL AND first_attempt_date IS NOT NULL AND fda IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY quarter ORDER BY avg_fda_rate))::INT AS weakness_rank
FROM hubs
