-- Bars sold per week, their four-week mean and their growth.
WITH weeks AS (
  SELECT store_id, period_no, sum(if(channel = 'sales_team', 0, total_bars_sold)) AS bars
  FROM orders_only_ledger JOIN line_channels USING (line_id) GROUP BY ALL
)
SELECT this.store_id, this.period_no, this.bars,
  sum(past.bars) FILTER (past.period_no > this.period_no - 4)
    / least(4, this.period_no - min(past.period_no) + 1) AS rate,
  max((this.bars - past.bars) / nullif(past.bars, 0))
    FILTER (past.period_no = this.period_no - 1) AS growth
FROM weeks this
JOIN weeks past ON past.store_id = this.store_id AND past.period_no <= this.period_no
GROUP BY this.store_id, this.period_no, this.bars
