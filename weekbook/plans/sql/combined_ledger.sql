-- The rows of all ledger sheets, aligned by heading.
WITH sheets AS (
  SELECT c.store_id, c.report_id, ledger_label AS source_period_report, sheet_id,
    list_transform(headings, lambda heading:
      lower(regexp_replace(heading, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS names
  FROM select_report_sheets c JOIN report_periods USING (report_id)
  JOIN report_sheets ON sheet_id = ledger_sheet_id
), aligned AS (
  SELECT store_id, report_id, row_id, source_period_report,
    list_transform(['order_id', 'order_date', 'email', 'box_or_bar_or_case', 'box_or_bar', 'source',
      'line_item_quantity', 'total_bars_sold', 'line_item_price', 'subtotal', 'discount',
      'shipping', 'tax', 'total', 'bar_cogs', 'total_shipping_cost'],
      lambda name: cells[list_position(names, name)]) AS cells
  FROM sheets JOIN report_rows USING (sheet_id)
), typed AS (
  SELECT *,
    list_transform(cells, lambda cell: if(cell IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, cell))
      AS texts,
    list_transform(cells, lambda cell:
      if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), cell, NULL))
      AS numerals,
    try_cast(numerals AS DECIMAL(16, 4)[]) AS amounts,
    try_cast(numerals AS DECIMAL(24, 12)[]) AS quotients
  FROM aligned
)
SELECT store_id, report_id, row_id, source_period_report, texts[1] AS order_id,
  texts[2] AS order_date, texts[3] AS email, coalesce(texts[4], texts[5]) AS box_or_bar_or_case,
  texts[6] AS source, amounts[7] AS line_item_quantity, amounts[8] AS total_bars_sold,
  quotients[9] AS line_item_price, amounts[10] AS subtotal, amounts[11] AS discount,
  amounts[12] AS shipping, amounts[13] AS tax, amounts[14] AS total, quotients[15] AS bar_cogs,
  amounts[16] AS total_shipping_cost
FROM typed
