-- The sales team's and the warehouse's stock in every period.
WITH sent AS (
  SELECT store_id, period_no, sum(total_bars_sold) AS bars
  FROM sample_ledger WHERE exclude_from_bars_sold GROUP BY ALL
), counts AS (
  SELECT store_id, period_no, coalesce(trunc(bars), 0)::BIGINT AS sendout_bars,
    trunc(singles_sold)::BIGINT AS singles_sold, trunc(ending_inventory)::BIGINT AS ending_inventory
  FROM period_summary LEFT JOIN sent USING (store_id, period_no)
)
SELECT counts.*,
  coalesce(pos_bars, 0) + sendout_bars AS pos_to_sell,
  coalesce(tot_pos_bars, 0) + sendout_bars AS pos_issued,
  pos_to_sell - singles_sold AS pos_outstanding,
  ending_inventory - pos_issued AS warehouse_bars,
  warehouse_bars < 0 AS negative_stock
FROM counts LEFT JOIN merge_period_inputs USING (store_id, period_no)
