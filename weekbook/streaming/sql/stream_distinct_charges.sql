-- Each charge once.
SELECT DISTINCT charge_id, store_id, period_no, kind, store_order_number, order_code, billed
FROM typed_charges
