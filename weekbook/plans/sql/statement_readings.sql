-- Each financial sheet's labels and numbers, read by headings ('money') and by position ('stock').
WITH sheets AS (
  SELECT c.report_id, sheet_id, unnest(['money', 'stock']) AS reading,
    unnest([coalesce(list_max(list_transform(headings,
      lambda heading, n: if(contains(lower(heading), 'metric'), n, NULL))), 1), 1]) AS label_place,
    unnest([coalesce(list_max(list_transform(headings,
      lambda heading, n: if(contains(lower(heading), 'value'), n, NULL))), 2), 2]) AS value_place
  FROM select_report_sheets c JOIN report_sheets ON sheet_id = financial_sheet_id
), lines AS (
  SELECT report_id, reading, row_id,
    regexp_replace(cells[label_place], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS label,
    lower(regexp_replace(if(label[1] IN ('+', '-'), label[2:], label),
      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS metric_key,
    regexp_replace(cells[value_place], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS cell,
    cell LIKE '(%)' AS negative,
    regexp_replace(regexp_replace(if(negative, cell[2:-2], cell), '[$,\xA0]', '', 'g'),
      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
    reading = 'money' AND ends_with(bare, '%') AS is_share,
    if(is_share, bare[:-2], bare) AS numeral
  FROM sheets JOIN report_rows USING (sheet_id)
  WHERE cells[label_place] NOT IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
)
SELECT report_id, reading, metric_key, min(row_id) AS first_row_id,
  last(CASE WHEN regexp_full_match(numeral, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(numeral AS DECIMAL(24, 12)) * if(negative, -1, 1) * if(is_share, 0.01, 1.00) END
    ORDER BY row_id)::DECIMAL(24, 12) AS value
FROM lines WHERE metric_key <> '' GROUP BY ALL
