-- Each saved total against the sum over the saved ledger.
WITH sums AS (
  SELECT store_id, period_no, [sum(total - tax - shipping)::DECIMAL(32, 12),
    sum(shipping)::DECIMAL(32, 12), sum(tax)::DECIMAL(32, 12), sum(bar_cogs)::DECIMAL(32, 12),
    sum(if(exclude_from_bars_sold, 0, total_bars_sold))::DECIMAL(32, 12)] AS summed
  FROM upgrade_saved_ledger GROUP BY ALL
), figures AS (
  SELECT store_id, period_no,
    unnest(['revenue', 'shipping_collected', 'taxes_collected', 'cogs', 'bars_sold']) AS figure,
    unnest([revenue, shipping_collected, taxes_collected, fine_cogs, bars_sold]) AS stated,
    unnest(summed) AS summed
  FROM typed_summaries JOIN sums USING (store_id, period_no) WHERE is_first
)
SELECT * EXCLUDE (summed), coalesce(summed, 0) AS from_ledger,
  (abs(stated - from_ledger) <= 0.01) IS TRUE AS ok
FROM figures
