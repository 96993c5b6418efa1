-- The master ledger minus the ledger without repeats.
SELECT store_id, period_no, sum(side)::BIGINT AS extra_rows,
  coalesce(sum(side * (total - tax - shipping)), 0) AS extra_revenue,
  sum(side * total_bars_sold) AS extra_bars,
  coalesce(sum(side * total_shipping_cost), 0) AS extra_shipment_cost
FROM (SELECT *, 1 AS side FROM master_ledger UNION ALL SELECT *, -1 FROM ledger_without_fanout)
GROUP BY ALL
