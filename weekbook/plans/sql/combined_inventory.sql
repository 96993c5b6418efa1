-- Each store's first opening, summed flows and last closing.
WITH sums AS (
  SELECT store_id, count(*) AS reports,
    coalesce(trunc(arg_min(starting_inventory, position)), 0)::BIGINT AS starting_inventory,
    coalesce(sum(trunc(COLUMNS('^((?:cases|boxes|singles|bars)_sold|(?:case|box|single)_bars)$'))),
      0)::BIGINT AS '\1',
    trunc(arg_max(ending_inventory, position))::BIGINT AS ending_inventory
  FROM report_stock_metrics JOIN report_periods USING (report_id, store_id)
  GROUP BY store_id
)
SELECT * REPLACE (
  if(ending_inventory <> 0, ending_inventory, starting_inventory - bars_sold) AS ending_inventory)
FROM sums
