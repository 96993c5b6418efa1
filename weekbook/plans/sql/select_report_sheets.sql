-- Each report's chosen sheets.
WITH top_rows AS (
  SELECT * FROM report_rows QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) <= 50
), sheets AS (
  SELECT sheet_id, report_id, lower(sheet_name) AS name,
    len(list_filter(headings, lambda heading: contains(lower(heading), 'metric'))) > 0
      OR sheet_id IN (SELECT sheet_id FROM top_rows
        WHERE contains(lower(cells[1]), 'gross revenue')) AS lookalike
  FROM report_sheets
)
SELECT report_id, store_id,
  min(sheet_id) FILTER (name LIKE '%master%' AND name LIKE '%log%') AS ledger_sheet_id,
  min(sheet_id) FILTER (name LIKE '%financial%' AND name LIKE '%summary%') AS statement_sheet_id,
  coalesce(statement_sheet_id, min(sheet_id) FILTER (lookalike)) AS financial_sheet_id,
  CASE WHEN count(sheet_id) = 0 THEN 'unreadable'
    WHEN coalesce(ledger_sheet_id, financial_sheet_id) IS NULL THEN 'no_sheet'
    ELSE 'ok' END AS status
FROM report_files LEFT JOIN sheets USING (report_id)
GROUP BY report_id, store_id
