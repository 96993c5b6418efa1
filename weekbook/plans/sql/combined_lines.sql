-- The lines of a consolidated statement.
SELECT section, generate_subscripts(metrics, 1)::INT AS line_no, unnest(metrics) AS metric
FROM (VALUES
  ('financial', ['revenue', 'shipping_collected', 'gross_revenue', 'taxes_collected', 'cogs',
    'fulfilment_cost', 'gross_profit', 'gross_margin']),
  ('inventory', ['starting_inventory', 'cases_sold', 'boxes_sold', 'singles_sold', 'case_bars',
    'box_bars', 'single_bars', 'bars_sold', 'starting_inventory', 'bars_sold', 'ending_inventory']),
  ('pos', ['pos_issued', 'pos_singles_sold', 'pos_outstanding', 'ending_inventory', 'pos_issued',
    'warehouse_bars'])
) AS sections (section, metrics)
