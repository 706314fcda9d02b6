WITH spans AS (
    SELECT
        region,
        promised_delivery_date,
        booking_timestamp::DATE AS opens,
        greatest(coalesce(actual_delivery_date, 'infinity'), opens) AS closes
    FROM $final_shipments
),
days AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM spans
)
SELECT
    region,
    backlog_date,
    count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (opens <= backlog_date AND closes > backlog_date) AS open_shipments,
    count(*) FILTER (
        opens <= backlog_date AND closes > backlog_date AND promised_delivery_date < backlog_date
    ) AS overdue_shipments
FROM spans, days
GROUP BY region, backlog_date
