-- Each week's send-outs as a lot, used up oldest first.
WITH weeks AS (
  SELECT store_id, period_no, sendout_bars,
    sum(greatest(sendout_bars, 0)) OVER so_far AS sent,
    sum(greatest(singles_sold, 0)) OVER so_far AS sold
  FROM pos_position
  WINDOW so_far AS (PARTITION BY store_id ORDER BY period_no)
)
SELECT lot.store_id, lot.period_no, lot.sendout_bars,
  least(lot.sendout_bars, greatest(lot.sent - max(later.sold), 0))::BIGINT AS remaining_bars,
  min(later.period_no) FILTER (later.sold >= lot.sent) AS cleared_period,
  coalesce(cleared_period, max(later.period_no)) - lot.period_no AS age_weeks
FROM weeks lot
JOIN weeks later ON later.store_id = lot.store_id AND later.period_no >= lot.period_no
WHERE lot.sendout_bars > 0
GROUP BY lot.store_id, lot.period_no, lot.sendout_bars, lot.sent
