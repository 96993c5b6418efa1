-- Shipping collected against shipping paid, by order size.
WITH sums AS (
  SELECT store_id,
    CASE WHEN bars >= 168 THEN 'case_or_more' WHEN bars >= 14 THEN 'several_boxes'
      WHEN bars >= 7 THEN 'one_box' ELSE 'under_box' END AS size_band,
    count(*) AS order_count, coalesce(sum(shipping), 0) AS shipping_collected,
    sum(shipment_cost) AS shipment_cost,
    count(*) FILTER (shipment_cost > coalesce(shipping, 0)) AS subsidised_orders
  FROM tracked_orders WHERE shipments > 0 GROUP BY ALL
)
SELECT *, shipping_collected / nullif(shipment_cost, 0) AS recovery FROM sums
