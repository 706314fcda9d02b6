SELECT line_id, arrived_at::DATE AS arrival_date, hour(arrived_at)::INT AS arrival_hour, line_text
FROM scan_feed
