-- The money figures of each report, by the first label that fits.
SELECT report_id, store_id,
  first(value ORDER BY first_row_id) FILTER (metric_key = 'revenue') AS revenue,
  first(value ORDER BY first_row_id)
    FILTER (metric_key LIKE '%shipping%' AND metric_key LIKE '%collected%') AS shipping_collected,
  first(value ORDER BY first_row_id) FILTER (metric_key LIKE '%gross revenue%') AS gross_revenue,
  first(value ORDER BY first_row_id) FILTER (metric_key LIKE '%taxes%') AS taxes_collected,
  first(value ORDER BY first_row_id) FILTER (metric_key LIKE '%cogs%') AS cogs,
  first(value ORDER BY first_row_id) FILTER (metric_key LIKE '%3pl%') AS fulfilment_cost,
  first(value ORDER BY first_row_id) FILTER (metric_key LIKE '%gross profit%') AS gross_profit
FROM select_report_sheets LEFT JOIN report_metric_map USING (report_id)
WHERE financial_sheet_id IS NOT NULL
GROUP BY ALL
