-- What each ledger part and each store's statement workbook holds.
SELECT store_id, report_id, 'Combined_Master_Log.xlsx' AS file_name, count(*) AS ledger_rows,
  0 AS statement_lines, NULL::DOUBLE AS gross_profit
FROM combined_ledger
GROUP BY store_id, report_id
UNION ALL
SELECT store_id, NULL, 'Combined_Period_Report.xlsx', 0, count(*)::INT,
  max(value) FILTER (metric = 'gross_profit')
FROM combined_report
GROUP BY store_id
