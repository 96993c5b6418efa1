-- The orders in which a store's running total passes 500, 1500, 2500 and so on.
SELECT store_id, order_name, first_period, total,
  sum(total) OVER (PARTITION BY store_id ORDER BY first_period, order_name) AS running_total,
  (floor(running_total + 500)::BIGINT // 1000 - floor(running_total - total + 500)::BIGINT // 1000)
    AS hits
FROM merge_order_book
WHERE total > 0
QUALIFY hits > 0
