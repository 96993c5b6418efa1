-- Every number cell counted as missing, numeric or bad.
WITH cells AS (
  SELECT 'order_lines' AS table_name, store_id, column_name, cell
  FROM order_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (lineitem_quantity,
    lineitem_price, subtotal, discount_amount, shipping, taxes, total))
  UNION ALL
  SELECT 'warehouse_charges', store_id, column_name, cell
  FROM warehouse_charges UNPIVOT INCLUDE NULLS (cell FOR column_name IN (total_quantity,
    total_price, custom_discount, total_tax, handling_fee, total_shipping_cost, packaging,
    ltl_freight, label_fee, receiving_fee, returns_fee, storage_fee))
), judged AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, store_id, column_name, cell) AS times,
    CASE WHEN coalesce(cell, '') IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing'
      WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND abs(try_cast(cell AS DOUBLE)) < 1e12 THEN 'number'
      ELSE 'bad' END AS verdict
  FROM cells
)
SELECT table_name, store_id, column_name, count(*) FILTER (verdict = 'missing') AS missing_cells,
  count(*) FILTER (verdict = 'number') AS number_cells,
  count(*) FILTER (verdict = 'bad') AS bad_cells,
  first(cell ORDER BY times DESC, cell) FILTER (verdict = 'bad') AS commonest_bad
FROM judged GROUP BY ALL
