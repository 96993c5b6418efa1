-- Whether each report's revenue and profit lines add up.
WITH gaps AS (
  SELECT *, revenue + shipping_collected - gross_revenue AS of_revenue,
    gross_revenue - abs(cogs) - abs(fulfilment_cost) - gross_profit AS of_profit
  FROM report_financials
)
SELECT report_id, store_id,
  round(of_revenue, 4) AS revenue_gap, (abs(of_revenue) <= 0.01) IS TRUE AS revenue_ok,
  round(of_profit, 4) AS profit_gap, (abs(of_profit) <= 0.01) IS TRUE AS profit_ok,
  gross_profit / nullif(gross_revenue, 0) AS gross_margin
FROM gaps
