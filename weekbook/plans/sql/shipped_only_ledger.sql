-- Billed order lines and samples under the older pack rules.
WITH entries AS (
  SELECT l.* EXCLUDE (box_or_bar_or_case, total_bars_sold, bar_cogs, total_shipping_cost),
    c.charge_id, c.shipment_cost,
    CASE WHEN line_item_price > 20 THEN 'box' WHEN line_item_price < 5 THEN 'bar' END AS box_or_bar
  FROM orders_only_ledger l
  JOIN typed_charges c ON c.kind = 'order_shipment' AND c.store_id = l.store_id
    AND c.period_no = l.period_no AND c.store_order_number = l.order_id
  UNION ALL BY NAME
  SELECT store_id, period_no, charge_id, order_code AS order_id, actual_shipment_date AS order_date,
    'FREE SAMPLE BOX' AS email, 'free_sample' AS source, total_quantity AS line_item_quantity,
    total_price / nullif(total_quantity, 0) AS line_item_price, custom_discount AS discount,
    total_tax AS tax, shipment_cost,
    CASE WHEN total_quantity <= 0 THEN NULL
      WHEN total_price > 20 * total_quantity THEN 'box'
      WHEN total_price < 10 * total_quantity THEN 'bar' END AS box_or_bar
  FROM typed_charges
  WHERE kind = 'sample'
)
SELECT store_id, period_no, line_id, charge_id, order_id, order_date, email, box_or_bar, source,
  line_item_quantity,
  coalesce(line_item_quantity * MAP {'bar': 1, 'box': 7}[box_or_bar], 0) AS total_bars_sold,
  line_item_price, subtotal, discount, shipping, tax, total,
  total_bars_sold * 39891.91 / 15848 AS bar_cogs, coalesce(shipment_cost, 0) AS total_shipping_cost
FROM entries
