-- Each order as its latest export shows it.
SELECT store_id, order_name, min(period_no) OVER exports AS first_period, period_no AS last_period,
  line_count, quantity, bars, paid_at, email, source, shipping, tax, total, revenue
FROM order_heads
WINDOW exports AS (PARTITION BY store_id, order_name)
QUALIFY period_no = max(period_no) OVER exports
