-- Each store's consolidated statement from its archived reports.
WITH sections (store_id, section, figures) AS (
  SELECT store_id, 'financial', [revenue, shipping_collected, gross_revenue, taxes_collected,
    -abs(cogs), -abs(fulfilment_cost), gross_profit, gross_margin]
  FROM combined_financials
  UNION ALL
  SELECT store_id, 'inventory', [starting_inventory, cases_sold, boxes_sold, singles_sold,
    case_bars, box_bars, single_bars, bars_sold, starting_inventory, -abs(bars_sold),
    ending_inventory]
  FROM combined_inventory
  UNION ALL
  SELECT store_id, 'pos', [pos_issued, pos_singles_sold, pos_outstanding, ending_inventory,
    -abs(pos_issued), warehouse_bars]
  FROM combined_pos
), failures AS (
  SELECT DISTINCT store_id, section, line_no, true AS failed
  FROM check_stock_rollups JOIN (VALUES
    ('bars_breakdown', 'inventory', 8), ('inventory_balance', 'inventory', 11),
    ('pos_balance', 'pos', 3), ('warehouse_balance', 'pos', 6), ('negative_stock', 'pos', 6)
  ) AS places (check_name, section, line_no) USING (check_name)
  WHERE NOT ok
)
SELECT store_id, section, line_no, metric, figures[line_no] AS value, failed IS NOT NULL AS warned
FROM sections JOIN combined_lines USING (section)
LEFT JOIN failures USING (store_id, section, line_no)
