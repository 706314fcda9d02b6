SELECT * FROM $final_shipments
