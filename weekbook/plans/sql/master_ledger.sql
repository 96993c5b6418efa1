-- Every order line once per shipment of its order in the same period, and the samples.
SELECT l.store_id, l.period_no, l.line_id, c.charge_id,
  l.* EXCLUDE (store_id, period_no, line_id, total_shipping_cost),
  c.shipment_cost AS total_shipping_cost, false AS exclude_from_bars_sold
FROM orders_only_ledger l
LEFT JOIN typed_charges c ON c.kind = 'order_shipment' AND c.store_id = l.store_id
  AND c.period_no = l.period_no AND c.store_order_number = l.order_id
UNION ALL BY NAME
SELECT * FROM sample_ledger
