-- Five reconciliations of each store's consolidated stock.
WITH checks AS (
  SELECT store_id,
    unnest(['bars_breakdown', 'inventory_balance', 'pos_balance', 'warehouse_balance',
      'negative_stock']) AS check_name,
    unnest([case_bars + box_bars + single_bars, starting_inventory - bars_sold,
      pos_issued - pos_singles_sold, p.ending_inventory - pos_issued, 0]) AS expected,
    unnest([bars_sold, i.ending_inventory, pos_outstanding, warehouse_bars, warehouse_bars])
      AS actual,
    unnest(['Cases, boxes and singles', 'Opening bars less sales', 'Issued bars less singles sold',
      'Closing bars less issued bars', NULL]) AS terms
  FROM combined_inventory i JOIN combined_pos p USING (store_id)
)
SELECT * EXCLUDE (terms), expected - actual AS diff,
  if(check_name = 'negative_stock', actual >= 0, diff = 0) AS ok,
  CASE WHEN ok THEN NULL
    WHEN check_name = 'negative_stock' THEN format('Warehouse stock is negative: {} bars', actual)
    ELSE format('{} come to {} bars, but the reports say {}', terms, expected, actual) END AS note
FROM checks
