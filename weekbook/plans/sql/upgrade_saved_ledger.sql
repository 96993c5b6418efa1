-- Saved ledger rows, typed and in the current layout.
WITH cells AS (
  SELECT saved_line_id, store_id, period_no, exclude_from_bars_sold AS flag,
    CASE WHEN COLUMNS('^(order_.*|email|box_.*)$') NOT IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
      THEN COLUMNS('^(order_.*|email|box_.*)$') END AS '\1',
    CASE WHEN regexp_full_match(COLUMNS('^(.*total.*|.*quantity|discount|shipping|tax)$'),
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      THEN try_cast(COLUMNS('^(.*total.*|.*quantity|discount|shipping|tax)$')
        AS DECIMAL(16, 4)) END AS '\1',
    CASE WHEN regexp_full_match(COLUMNS('^(line_item_price|bar_cogs)$'),
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      THEN try_cast(COLUMNS('^(line_item_price|bar_cogs)$') AS DECIMAL(24, 12)) END AS '\1'
  FROM saved_ledger
)
SELECT saved_line_id, store_id, period_no, order_id, order_date, email,
  coalesce(box_or_bar_or_case, box_or_bar) AS box_or_bar_or_case, order_source AS source,
  line_item_quantity, total_bars_sold, line_item_price, subtotal, discount, shipping, tax, total,
  bar_cogs, total_shipping_cost,
  lower(regexp_replace(flag, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    IS NOT DISTINCT FROM 'true' AS exclude_from_bars_sold
FROM cells
