-- Each store's money figures summed over its reports.
WITH sums AS (
  SELECT store_id, count(*) AS reports,
    coalesce(sum(COLUMNS('^(.*revenue|.*collected|cogs|.*cost|.*profit)$')), 0) AS '\1'
  FROM report_financials GROUP BY store_id
)
SELECT *, gross_profit / nullif(gross_revenue, 0) AS gross_margin
FROM sums
WHERE (revenue, shipping_collected, gross_revenue, taxes_collected, cogs, fulfilment_cost,
  gross_profit) <> (0, 0, 0, 0, 0, 0, 0)
