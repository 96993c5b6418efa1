-- Every order line once, with all of an order's shipment costs on one of its lines.
WITH costs AS (
  SELECT store_id, period_no, store_order_number AS order_id, sum(shipment_cost) AS cost
  FROM typed_charges WHERE kind = 'order_shipment' GROUP BY ALL
)
SELECT store_id, period_no, line_id, NULL::BIGINT AS charge_id,
  l.* EXCLUDE (store_id, period_no, line_id, total_shipping_cost),
  CASE WHEN row_number() OVER (PARTITION BY store_id, period_no, order_id
    ORDER BY total IS NULL, line_id) = 1 THEN cost END AS total_shipping_cost,
  false AS exclude_from_bars_sold
FROM orders_only_ledger l LEFT JOIN costs USING (store_id, period_no, order_id)
UNION ALL BY NAME
SELECT * FROM sample_ledger
