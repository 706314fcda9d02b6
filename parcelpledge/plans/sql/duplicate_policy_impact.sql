SELECT
    shipment_id,
    dropped.fda AS fda_drop_all,
    kept.fda AS fda_keep_first,
    dropped.actual_delivery_date AS delivery_date_drop_all,
    kept.actual_delivery_date AS delivery_date_keep_first,
    dropped.credit_liability AS liability_drop_all,
    kept.credit_liability AS liability_keep_first
FROM $final_shipments AS dropped
JOIN $silver_final_shipments AS kept USING (shipment_id)
WHERE fda_drop_all IS DISTINCT FROM fda_keep_first
    OR delivery_date_drop_all IS DISTINCT FROM delivery_date_keep_first
    OR liability_drop_all IS DISTINCT FROM liability_keep_first
