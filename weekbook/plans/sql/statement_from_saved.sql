-- Statement figures from saved summaries, with profit and margin worked out anew.
WITH income AS (
  SELECT store_id, period_no,
    coalesce(sum(COLUMNS('^(revenue|.*_collected)$')), 0) AS '\1'
  FROM typed_summaries GROUP BY store_id, period_no
), goods AS (
  SELECT store_id, period_no, sum(bar_cogs) AS ledger_cogs FROM upgrade_saved_ledger GROUP BY ALL
)
SELECT store_id, period_no, i.revenue, i.shipping_collected,
  i.revenue + i.shipping_collected AS gross_revenue, i.taxes_collected,
  coalesce(fine_cogs, ledger_cogs, 0) AS cogs, coalesce(shipping_costs_total, 0) AS fulfilment_cost,
  gross_revenue - fulfilment_cost - cogs::DOUBLE AS gross_profit,
  gross_profit / nullif(gross_revenue, 0) AS gross_margin,
  coalesce(trunc(COLUMNS('^(.*_inventory|.*_sold)$')), 0)::BIGINT AS '\1'
FROM typed_summaries
JOIN income i USING (store_id, period_no) LEFT JOIN goods USING (store_id, period_no)
WHERE is_first
