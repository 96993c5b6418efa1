-- The periods that have an order line or a charge.
SELECT store_id, period_no FROM order_lines
UNION
SELECT store_id, period_no FROM warehouse_charges
