-- Each payment with each shipment of its order in the six weeks that follow.
SELECT DISTINCT line_id, charge_id, store_id, order_name, (shipped_day - paid_day)::INT AS lag_days,
  shipment_cost
FROM typed_lines JOIN payment_times USING (paid_at)
JOIN dated_shipments USING (store_id, order_name)
WHERE lag_days BETWEEN 0 AND 42
