-- Each report's stated revenue and cost of goods against its ledger sheet.
SELECT report_id, f.store_id, count(row_id) AS ledger_rows, revenue AS stated_revenue,
  coalesce(sum(total - tax - shipping), 0)::DECIMAL(26, 4) AS ledger_revenue,
  (abs(stated_revenue - ledger_revenue) <= 0.01) IS TRUE AS revenue_ok,
  abs(cogs) AS stated_cogs, coalesce(sum(bar_cogs), 0) AS ledger_cogs,
  (abs(stated_cogs - ledger_cogs) <= 0.01) IS TRUE AS cogs_ok
FROM report_financials f JOIN select_report_sheets USING (report_id)
LEFT JOIN combined_ledger USING (report_id)
WHERE ledger_sheet_id IS NOT NULL
GROUP BY report_id, f.store_id, revenue, cogs
