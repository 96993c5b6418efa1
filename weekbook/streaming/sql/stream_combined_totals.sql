-- Each store's consolidated totals once all its reports are filed.
SELECT store_id, reports_seen, gross_revenue, gross_profit, gross_margin, starting_inventory,
  bars_sold, i.ending_inventory, warehouse_bars
FROM (SELECT store_id, count(*) AS reports_seen FROM report_files GROUP BY ALL)
LEFT JOIN combined_financials USING (store_id)
LEFT JOIN combined_inventory i USING (store_id)
LEFT JOIN combined_pos USING (store_id)
