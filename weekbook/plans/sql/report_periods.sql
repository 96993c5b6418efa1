-- Each report's label, dates and place in its store's series.
WITH spans AS (
  SELECT f.report_id, f.store_id, file_name,
    '(?i)(\d{4}-\d{2}-\d{2})\s*_?to\s*_?(\d{4}-\d{2}-\d{2})' AS pattern,
    regexp_extract(if(regexp_matches(l.sheet_name, pattern), l.sheet_name, file_name), pattern)
      AS ledger_span,
    regexp_extract(if(regexp_matches(s.sheet_name, pattern), s.sheet_name, file_name), pattern)
      AS statement_span
  FROM report_files f JOIN select_report_sheets USING (report_id)
  LEFT JOIN report_sheets l ON l.sheet_id = ledger_sheet_id
  LEFT JOIN report_sheets s ON s.sheet_id = statement_sheet_id
)
SELECT report_id, store_id,
  coalesce(strftime(try_cast(ledger_span[:10] AS DATE), '%m/%d/%y') || '-'
    || strftime(try_cast(ledger_span[-10:] AS DATE), '%m/%d/%y'), file_name) AS ledger_label,
  try_cast(statement_span[:10] AS DATE) AS period_start,
  try_cast(statement_span[-10:] AS DATE) AS period_end,
  row_number() OVER (PARTITION BY store_id ORDER BY period_start NULLS LAST, report_id)::INT
    AS position
FROM spans
