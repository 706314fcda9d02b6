SELECT 'shipments' AS table_name, * FROM shipments
UNION ALL BY NAME
SELECT 'billing' AS table_name, * FROM billing
