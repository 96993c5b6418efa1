-- Lines with a total that are equal but for their id.
WITH equal AS (
  SELECT * EXCLUDE (line_id), min(line_id) AS first_line_id, count(*) AS copies
  FROM orders_only_ledger WHERE order_id IS NOT NULL AND total IS NOT NULL GROUP BY ALL
)
SELECT store_id, period_no, order_id AS order_name, first_line_id, copies,
  (copies - 1) * coalesce(total - tax - shipping, 0) AS extra_revenue,
  (copies - 1) * total_bars_sold AS extra_bars
FROM equal WHERE copies > 1
