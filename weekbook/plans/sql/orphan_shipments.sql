-- Shipments whose order isn't in their own period's export.
WITH orphans AS (
  SELECT charge_id, store_id, period_no, store_order_number, count(*) AS copies, shipment_cost
  FROM dated_shipments ANTI JOIN order_heads USING (store_id, period_no, order_name) GROUP BY ALL
), found AS (
  SELECT s.*, min(o.period_no) FILTER (o.order_name = s.store_order_number) AS exactly,
    min(o.period_no) AS loosely
  FROM orphans s
  LEFT JOIN order_heads o ON o.store_id = s.store_id
    AND regexp_replace(
      regexp_replace(o.order_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '^#', '')
    = regexp_replace(
      regexp_replace(s.store_order_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '^#', '')
  GROUP BY ALL
)
SELECT * EXCLUDE (exactly, loosely),
  CASE WHEN exactly IS NOT NULL THEN 'other_period' WHEN loosely IS NOT NULL THEN 'misspelt'
    ELSE 'unknown' END AS reason,
  coalesce(exactly, loosely) AS order_period
FROM found
