-- The lines without a pack, by the gap between bands that their price falls in.
WITH lines AS (
  SELECT *, count(*) OVER (PARTITION BY store_id) AS store_lines,
    count(*) OVER (PARTITION BY store_id, line_item_price) AS times
  FROM orders_only_ledger
)
SELECT store_id,
  CASE WHEN line_item_price BETWEEN 6.5 AND 20 THEN 'bar_to_box'
    WHEN line_item_price BETWEEN 100 AND 250 THEN 'box_to_case'
    WHEN line_item_price >= 500 THEN 'above_case' ELSE 'no_price' END AS gap,
  count(*) AS line_count, coalesce(sum(line_item_quantity), 0) AS quantity,
  coalesce(sum(line_item_quantity * line_item_price), 0) AS line_value,
  first(line_item_price ORDER BY times DESC, line_item_price) AS commonest_price,
  count(*) / max(store_lines) AS line_share
FROM lines WHERE box_or_bar_or_case IS NULL GROUP BY ALL
