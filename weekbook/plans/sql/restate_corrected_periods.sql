-- Every period's summary over the bill now in force.
WITH bills AS (
  SELECT * FROM typed_bills
  QUALIFY revision IS NOT DISTINCT FROM max(revision) OVER (PARTITION BY store_id, period_no)
), entries AS (
  SELECT l.store_id, l.period_no, total - tax - shipping AS revenue, total_bars_sold AS bars,
    shipping, c.shipment_cost
  FROM orders_only_ledger l
  LEFT JOIN bills c ON c.kind = 'order_shipment' AND c.store_id = l.store_id
    AND c.period_no = l.period_no AND c.store_order_number = l.order_id
  UNION ALL BY NAME
  SELECT store_id, period_no, shipment_cost,
    if(regexp_matches(lower(description), 'gtm|sales team|sales_team|marketing'), 0,
      7 * total_quantity) AS bars
  FROM bills WHERE kind = 'sample'
  UNION ALL BY NAME
  SELECT store_id, period_no, revision, if(kind = 'overhead', billed, 0) AS overhead FROM bills
), sums AS (
  SELECT store_id, period_no, max(revision) AS revision, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(shipment_cost), 0) AS shipment_cost, coalesce(sum(overhead), 0) AS overhead_cost,
    coalesce(sum(bars), 0) AS bars_sold, coalesce(sum(shipping), 0) AS shipping
  FROM entries GROUP BY ALL
)
SELECT s.* EXCLUDE (shipping),
  s.revenue + s.shipping - s.shipment_cost - s.overhead_cost - i.payment_processing_fee
    - s.bars_sold * 39891.91 / 15848 AS gross_profit,
  before.gross_profit AS previous_gross_profit
FROM sums s
LEFT JOIN merge_period_inputs i USING (store_id, period_no)
LEFT JOIN period_summary before USING (store_id, period_no)
