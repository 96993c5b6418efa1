-- Each order with its shipments from any period.
SELECT store_id, order_name, first_period, count(charge_id) AS shipments,
  coalesce(sum(shipment_cost), 0) AS shipment_cost, min(period_no) AS shipped_period,
  CASE WHEN shipments = 0 AND source = 'quick_sale' THEN 'in_person'
    WHEN shipments = 0 THEN 'open'
    WHEN shipped_period > first_period THEN 'late' ELSE 'on_time' END AS status,
  (min(shipped_day) - paid_day)::INT AS lag_days,
  quantity - coalesce(sum(total_quantity), 0) AS unshipped_quantity
FROM merge_order_book
LEFT JOIN payment_times USING (paid_at) LEFT JOIN dated_shipments USING (store_id, order_name)
GROUP BY store_id, order_name, first_period, source, paid_day, quantity
