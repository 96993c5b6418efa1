-- The orders open at the close of each period.
SELECT p.store_id, p.period_no, count(order_name) AS open_orders,
  coalesce(sum(revenue), 0) AS open_revenue, coalesce(sum(bars), 0) AS open_bars,
  p.period_no - min(first_period) AS oldest_weeks
FROM loaded_periods p
LEFT JOIN tracked_orders o ON o.store_id = p.store_id AND status <> 'in_person'
  AND first_period <= p.period_no AND coalesce(shipped_period, 2147483648) > p.period_no
GROUP BY p.store_id, p.period_no
