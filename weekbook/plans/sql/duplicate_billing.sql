-- Parcel codes on more than one shipment row.
SELECT store_id, order_code, count(*) AS times_billed,
  count(DISTINCT charge_id) AS distinct_charges, min(period_no) AS first_period,
  max(period_no) AS last_period, sum(coalesce(shipment_cost, 0)) AS billed,
  sum(coalesce(shipment_cost, 0)) - arg_min(coalesce(shipment_cost, 0), charge_id) AS overbilled
FROM typed_charges
WHERE charge_type = 'Shipment Order' AND order_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
