-- Each store's first stacked row per order, quantity and price.
SELECT *, count(*) OVER alike AS copies
FROM combined_ledger
WINDOW alike AS (PARTITION BY store_id, order_id, line_item_quantity, line_item_price)
QUALIFY row_number() OVER (alike ORDER BY report_id, row_id) = 1
