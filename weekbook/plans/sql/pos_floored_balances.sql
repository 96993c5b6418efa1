-- The sales team's stock week by week, never below zero.
WITH RECURSIVE weeks AS (
  SELECT store_id, period_no, row_number() OVER (PARTITION BY store_id ORDER BY period_no) AS week,
    greatest(sendout_bars, 0) AS sendout_bars, greatest(singles_sold, 0) AS singles_sold
  FROM pos_position
), openings (store_id, week, opening_pos) AS (
  SELECT store_id, week, 0::BIGINT FROM weeks WHERE week = 1
  UNION ALL
  SELECT store_id, week + 1, greatest(opening_pos + sendout_bars - singles_sold, 0)
  FROM openings JOIN weeks USING (store_id, week)
)
SELECT store_id, period_no, opening_pos, sendout_bars, singles_sold,
  least(singles_sold, opening_pos + sendout_bars) AS sold_from_pos,
  singles_sold - sold_from_pos AS sold_from_warehouse,
  opening_pos + sendout_bars - sold_from_pos AS closing_pos
FROM openings JOIN weeks USING (store_id, week)
