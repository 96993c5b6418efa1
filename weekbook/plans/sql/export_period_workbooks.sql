-- What each period's workbook holds.
SELECT store_id, period_no, report_name || '.xlsx' AS file_name, ledger_rows,
  statement_rows::INT AS statement_lines, gross_profit
FROM backfill_period_reports JOIN billing_periods USING (store_id, period_no)
WHERE status = 'published'
