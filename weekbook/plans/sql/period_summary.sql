-- Profit and stock of every loaded period.
WITH overhead AS (
  SELECT store_id, period_no, sum(billed) AS overhead_cost
  FROM typed_charges WHERE kind = 'overhead' GROUP BY ALL
), joined AS (
  SELECT * FROM loaded_periods
  LEFT JOIN summary_from_ledger_csv USING (store_id, period_no)
  LEFT JOIN overhead USING (store_id, period_no)
), sums AS (
  SELECT coalesce(COLUMNS('(.*)'), 0) AS '\1' FROM joined
)
SELECT store_id, period_no, revenue, shipping_collected, taxes_collected, cogs, shipment_cost,
  overhead_cost, payment_processing_fee,
  shipment_cost + overhead_cost + payment_processing_fee AS fulfilment_cost,
  revenue + shipping_collected - fulfilment_cost - cogs AS gross_profit,
  if(revenue = 0, NULL, gross_profit / nullif(revenue + shipping_collected, 0)) AS gross_margin,
  starting_inventory, cases_sold, boxes_sold, singles_sold, bars_sold,
  starting_inventory - bars_sold AS ending_inventory
FROM sums LEFT JOIN merge_period_inputs USING (store_id, period_no)
