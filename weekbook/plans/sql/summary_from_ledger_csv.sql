-- The sums over each period's ledger rows.
SELECT store_id, period_no, count(*) AS ledger_rows,
  count(*) - count(total_shipping_cost) AS rows_without_cost,
  coalesce(sum(total - tax - shipping), 0) AS revenue,
  coalesce(sum(shipping), 0) AS shipping_collected,
  coalesce(sum(tax), 0) AS taxes_collected,
  coalesce(sum(bar_cogs), 0) AS cogs,
  coalesce(sum(total_shipping_cost), 0) AS shipment_cost,
  coalesce(sum(sold) FILTER (box_or_bar_or_case = 'case'), 0) AS cases_sold,
  coalesce(sum(sold) FILTER (box_or_bar_or_case = 'box'), 0) AS boxes_sold,
  coalesce(sum(sold) FILTER (box_or_bar_or_case = 'bar'), 0) AS singles_sold,
  coalesce(sum(total_bars_sold) FILTER (NOT exclude_from_bars_sold), 0) AS bars_sold
FROM (SELECT *, if(source = 'sales_team', 0, line_item_quantity) AS sold FROM master_ledger)
GROUP BY ALL
