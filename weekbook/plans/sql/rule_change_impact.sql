-- Each period under the current and the older rules.
WITH legacy AS (
  SELECT store_id, period_no, sum(total - tax - shipping) AS sales, sum(shipping) AS postage,
    sum(total_bars_sold) AS bars, sum(bar_cogs) AS goods, sum(total_shipping_cost) AS parcels
  FROM shipped_only_ledger GROUP BY ALL
)
SELECT store_id, period_no, revenue, bars_sold, shipment_cost, gross_profit,
  coalesce(sales, 0) AS legacy_revenue, coalesce(bars, 0) AS legacy_bars_sold,
  coalesce(parcels, 0) AS legacy_shipment_cost,
  legacy_revenue + coalesce(postage, 0) - legacy_shipment_cost - overhead_cost
    - payment_processing_fee - coalesce(goods, 0) AS legacy_gross_profit
FROM period_summary LEFT JOIN legacy USING (store_id, period_no)
