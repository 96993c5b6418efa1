-- The cost of samples and send-outs against revenue.
SELECT store_id, period_no, count(*) FILTER (NOT sendout) AS samples,
  sum(if(sendout, 0, total_bars_sold)) AS sample_bars,
  sum(if(sendout, 0, bar_cogs + coalesce(total_shipping_cost, 0))) AS sample_cost,
  count(*) FILTER (sendout) AS sendouts, sum(if(sendout, total_bars_sold, 0)) AS sendout_bars,
  sum(if(sendout, coalesce(total_shipping_cost, 0), 0)) AS sendout_cost,
  (sample_cost + sendout_cost) / nullif(revenue, 0) AS cost_share
FROM (SELECT *, exclude_from_bars_sold AS sendout FROM sample_ledger)
JOIN period_summary USING (store_id, period_no)
GROUP BY store_id, period_no, revenue
