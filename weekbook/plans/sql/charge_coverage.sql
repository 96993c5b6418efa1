-- What each kind of charge was billed at and booked at.
WITH bucketed AS (
  SELECT c.*, line_count,
    CASE WHEN kind = 'order_shipment' THEN if(line_count IS NULL, 'orphan', 'matched')
      WHEN charge_id IN (SELECT charge_id FROM sample_ledger WHERE exclude_from_bars_sold)
        THEN 'sendout'
      ELSE kind END AS bucket
  FROM typed_charges c
  LEFT JOIN order_heads o ON o.store_id = c.store_id AND o.period_no = c.period_no
    AND o.order_name = c.store_order_number
)
SELECT store_id, period_no, bucket, count(*) AS charges, sum(billed) AS billed,
  coalesce(sum(CASE WHEN bucket = 'matched' THEN shipment_cost * line_count
    WHEN bucket IN ('sample', 'sendout') THEN shipment_cost
    WHEN bucket = 'overhead' THEN billed END), 0) AS booked
FROM bucketed GROUP BY ALL
