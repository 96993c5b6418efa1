-- The stock figures of each report, by the first label that holds both phrases of a rule.
WITH rules (figure, attempt, phrase, other_phrase) AS (VALUES
  ('starting_inventory', 1, 'starting inventory', ''),
  ('cases_sold', 1, 'cases sold', 'this period'), ('cases_sold', 2, 'cases sold', ''),
  ('boxes_sold', 1, 'boxes sold', 'this period'), ('boxes_sold', 2, 'boxes sold', ''),
  ('singles_sold', 1, 'single bars sold', 'this period'), ('singles_sold', 2, 'bars sold', ''),
  ('case_bars', 1, 'case bars sold', ''),
  ('box_bars', 1, 'box bars sold', ''),
  ('single_bars', 1, 'single bars sold', ''),
  ('bars_sold', 1, 'total inventory sold', ''),
  ('ending_inventory', 1, 'ending inventory', ''),
  ('pos_issued', 1, 'total pos bars', 'sales members'), ('pos_issued', 2, 'total pos bars', ''),
  ('pos_singles_sold', 1, 'single bars sold', ''), ('pos_singles_sold', 2, 'bars sold', 'single'),
  ('pos_outstanding', 1, 'bars outstanding', ''), ('pos_outstanding', 2, 'outstanding', 'pos'),
  ('warehouse_bars', 1, 'bars left at 3pl', ''), ('warehouse_bars', 2, 'bars left', '3pl')
), attempts AS (
  SELECT report_id, figure, attempt, first(value ORDER BY first_row_id) AS value
  FROM statement_readings
  JOIN rules ON contains(metric_key, phrase) AND contains(metric_key, other_phrase)
  WHERE reading = 'stock' GROUP BY ALL
), figures AS (
  SELECT report_id, map(list(figure), list(value)) AS found
  FROM (SELECT report_id, figure, arg_min(value, attempt) AS value FROM attempts GROUP BY ALL)
  GROUP BY ALL
)
SELECT c.report_id, store_id, found['starting_inventory'] AS starting_inventory,
  found['cases_sold'] AS cases_sold, found['boxes_sold'] AS boxes_sold,
  found['singles_sold'] AS singles_sold, found['case_bars'] AS case_bars,
  found['box_bars'] AS box_bars,
  if(map_contains(found, 'single_bars'), found['single_bars'], singles_sold) AS single_bars,
  found['bars_sold'] AS bars_sold, found['ending_inventory'] AS ending_inventory,
  found['pos_issued'] AS pos_issued, found['pos_singles_sold'] AS pos_singles_sold,
  found['pos_outstanding'] AS pos_outstanding, found['warehouse_bars'] AS warehouse_bars
FROM select_report_sheets c LEFT JOIN figures USING (report_id)
JOIN report_sheets ON sheet_id = statement_sheet_id AND len(headings) >= 2
