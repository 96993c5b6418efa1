-- Each order booked in the period in which it was fulfilled.
WITH sums AS (
  SELECT store_id, if(status = 'late', shipped_period, first_period) AS period_no,
    count(*) AS order_count, count(*) FILTER (status = 'late') AS late_orders,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(shipping), 0) AS shipping_collected,
    sum(bars) AS bars_sold, sum(shipment_cost) AS shipment_cost
  FROM tracked_orders WHERE status <> 'open' GROUP BY ALL
)
SELECT *, bars_sold * 39891.91 / 15848 AS cogs,
  revenue + shipping_collected - shipment_cost - cogs AS order_profit
FROM sums
