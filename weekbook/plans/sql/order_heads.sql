-- The first line of each named order in each export, with the sums over all its lines.
SELECT store_id, period_no, order_id AS order_name, order_date AS paid_at, email, source, subtotal,
  discount, shipping, tax, total, total - tax - shipping AS revenue,
  count(*) OVER lines AS line_count,
  coalesce(sum(line_item_quantity) OVER lines, 0) AS quantity,
  sum(total_bars_sold) OVER lines AS bars,
  coalesce(sum(total - tax - shipping) OVER lines, 0) AS summed_revenue,
  CASE WHEN count(line_item_quantity * line_item_price) OVER lines = line_count
    THEN sum(line_item_quantity * line_item_price) OVER lines END AS goods
FROM orders_only_ledger
WHERE order_id IS NOT NULL
WINDOW lines AS (PARTITION BY store_id, period_no, order_id)
QUALIFY line_id = min(line_id) OVER lines
