-- Periods with a profit figure, summed at four grains.
SELECT CASE WHEN store_id IS NULL AND quarter_no IS NULL THEN 'all'
    WHEN store_id IS NULL THEN 'quarter'
    WHEN quarter_no IS NULL THEN 'store' ELSE 'store_quarter' END AS grain,
  store_id, quarter_no, count(*) AS periods, sum(revenue + shipping_collected) AS gross_revenue,
  sum(cogs) AS cogs, sum(fulfilment_cost) AS fulfilment_cost, sum(gross_profit) AS gross_profit,
  sum(gross_profit) / nullif(gross_revenue, 0) AS gross_margin, sum(bars_sold) AS bars_sold
FROM (SELECT *, floor((period_no - 1) / 13)::INT + 1 AS quarter_no FROM period_summary)
WHERE gross_profit IS NOT NULL
GROUP BY CUBE (store_id, quarter_no)
HAVING count(*) > 0
