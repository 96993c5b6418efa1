-- Typed opening balances against the previous period's closing ones.
WITH balances AS (
  SELECT this.store_id, this.period_no,
    unnest(['inventory', 'pos_held', 'pos_issued']) AS balance, before.period_no AS previous_period,
    unnest([starting_inventory, pos_bars, tot_pos_bars]) AS typed,
    unnest([before.ending_inventory, before.pos_outstanding, before.pos_issued]) AS expected
  FROM loaded_periods this
  LEFT JOIN merge_period_inputs USING (store_id, period_no)
  ASOF JOIN pos_position before
    ON before.store_id = this.store_id AND before.period_no < this.period_no
)
SELECT *, typed - expected AS diff,
  CASE sign(diff) WHEN 0 THEN 'ok' WHEN 1 THEN 'higher' WHEN -1 THEN 'lower'
    ELSE 'unknown' END AS status
FROM balances
