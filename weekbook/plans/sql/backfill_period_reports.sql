-- What is stored for each loaded period once all that have a statement are published.
WITH statements AS (
  SELECT store_id, period_no, count(*) AS lines, max(value) FILTER (line_no = 7) AS gross_profit
  FROM period_statement GROUP BY ALL
), ledgers AS (
  SELECT store_id, period_no, count(*) AS entries, sum(total_bars_sold) AS bars
  FROM master_ledger SEMI JOIN statements USING (store_id, period_no) GROUP BY ALL
)
SELECT store_id, period_no, if(lines IS NULL, 'no_inputs', 'published') AS status,
  coalesce(entries, 0) AS ledger_rows, coalesce(lines, 0) AS statement_rows,
  coalesce(bars, 0) AS ledger_bars, gross_profit
FROM loaded_periods
LEFT JOIN statements USING (store_id, period_no) LEFT JOIN ledgers USING (store_id, period_no)
