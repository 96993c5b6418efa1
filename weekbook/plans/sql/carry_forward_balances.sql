-- Each store's balances, chained week by week from its first typed opening.
WITH RECURSIVE weeks AS (
  SELECT store_id, period_no, row_number() OVER (PARTITION BY store_id ORDER BY period_no) AS week,
    s.starting_inventory, pos_bars, tot_pos_bars, bars_sold, sendout_bars, p.singles_sold
  FROM period_summary s JOIN pos_position p USING (store_id, period_no)
  LEFT JOIN merge_period_inputs USING (store_id, period_no)
), openings (store_id, week, opening_inventory, opening_pos, opening_issued) AS (
  (SELECT store_id, week, starting_inventory::DECIMAL(38, 4), pos_bars, tot_pos_bars
   FROM weeks WHERE starting_inventory IS NOT NULL
   QUALIFY week = min(week) OVER (PARTITION BY store_id))
  UNION ALL
  SELECT store_id, week + 1, opening_inventory - bars_sold,
    opening_pos + sendout_bars - singles_sold, opening_issued + sendout_bars
  FROM openings JOIN weeks USING (store_id, week)
)
SELECT store_id, period_no, opening_inventory, opening_pos, opening_issued,
  opening_inventory - bars_sold AS ending_inventory,
  opening_pos + sendout_bars - singles_sold AS pos_outstanding,
  opening_issued + sendout_bars AS pos_issued, ending_inventory - pos_issued AS warehouse_bars
FROM openings JOIN weeks USING (store_id, week)
