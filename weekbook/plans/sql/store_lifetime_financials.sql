-- Each store's archived reports and loaded periods together.
WITH contributions (store_id, archived, gross_revenue, cogs, fulfilment_cost, gross_profit) AS (
  SELECT store_id, true, gross_revenue, abs(cogs), abs(fulfilment_cost), gross_profit
  FROM report_financials
  UNION ALL
  SELECT store_id, false, (revenue + shipping_collected)::DECIMAL(32, 12), cogs,
    fulfilment_cost::DECIMAL(32, 12), gross_profit
  FROM period_summary WHERE gross_profit IS NOT NULL
), sums AS (
  SELECT store_id, count(*) FILTER (archived) AS reports, count(*) FILTER (NOT archived) AS periods,
    coalesce(sum(COLUMNS('^(gross_.*|cogs|fulfilment_cost)$')), 0) AS '\1'
  FROM contributions GROUP BY store_id
)
SELECT *, gross_profit / nullif(gross_revenue, 0) AS gross_margin FROM sums
