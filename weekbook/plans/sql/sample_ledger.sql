-- Shipments without an order: free samples, and send-outs with their money zeroed.
WITH samples AS (
  SELECT store_id, period_no, charge_id, order_code AS order_id,
    actual_shipment_date AS order_date, 'FREE SAMPLES' AS email, 'box' AS box_or_bar_or_case,
    'free_sample' AS source, total_quantity AS line_item_quantity,
    coalesce(7 * total_quantity, 0) AS total_bars_sold,
    total_price / nullif(total_quantity, 0) AS line_item_price, NULL::DECIMAL(19, 4) AS subtotal,
    custom_discount AS discount, NULL::DECIMAL(19, 4) AS shipping, total_tax AS tax,
    NULL::DECIMAL(19, 4) AS total, total_bars_sold * 39891.91 / 15848 AS bar_cogs,
    shipment_cost AS total_shipping_cost,
    coalesce(regexp_matches(lower(description), 'gtm|sales team|sales_team|marketing'), false)
      AS exclude_from_bars_sold
  FROM typed_charges
  WHERE kind = 'sample'
)
SELECT * FROM samples WHERE NOT exclude_from_bars_sold
UNION ALL
SELECT * REPLACE ('SENT TO SALES TEAM' AS email, 'sales_team' AS source, 0 AS line_item_price,
  0 AS subtotal, 0 AS discount, 0 AS shipping, 0 AS tax, 0 AS total, 0 AS bar_cogs)
FROM samples WHERE exclude_from_bars_sold
