-- Every order line with its pack, bars and cost of goods.
WITH packed AS (
  SELECT *,
    CASE WHEN lineitem_price < 6.5 THEN 'bar'
      WHEN lineitem_price > 20 AND lineitem_price < 100 THEN 'box'
      WHEN lineitem_price > 250 AND lineitem_price < 500 THEN 'case' END AS pack,
    coalesce(lineitem_quantity * MAP {'bar': 1, 'box': 7, 'case': 168}[pack], 0) AS bars
  FROM typed_lines
)
SELECT store_id, period_no, line_id, order_name AS order_id, paid_at AS order_date, email,
  pack AS box_or_bar_or_case, order_source AS source, lineitem_quantity AS line_item_quantity,
  bars AS total_bars_sold, lineitem_price AS line_item_price, subtotal,
  discount_amount AS discount, shipping, taxes AS tax, total,
  bars * 39891.91 / 15848 AS bar_cogs, NULL::DOUBLE AS total_shipping_cost
FROM packed
