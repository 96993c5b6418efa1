-- Order lines with missing cells as nulls and numbers as decimals.
SELECT line_id, store_id, period_no,
  CASE WHEN COLUMNS('^(order_name|email|paid_at|order_source)$') NOT IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
    THEN COLUMNS('^(order_name|email|paid_at|order_source)$') END AS '\1',
  CASE WHEN regexp_full_match(
      COLUMNS('^(lineitem_.*|subtotal|discount_amount|shipping|taxes|total)$'),
      ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(COLUMNS('^(lineitem_.*|subtotal|discount_amount|shipping|taxes|total)$')
      AS DECIMAL(16, 4))::DECIMAL(19, 4) END AS '\1'
FROM order_lines
