-- Each order's profit and margin.
SELECT store_id, order_name, first_period, status, revenue + shipping AS gross_revenue,
  bars * 39891.91 / 15848 AS cogs, shipment_cost, gross_revenue - shipment_cost - cogs AS profit,
  profit / nullif(gross_revenue, 0) AS margin
FROM tracked_orders
