-- The channel of each order line: its head's source, or its own if it has no order name.
SELECT line_id, coalesce(nullif(lower(regexp_replace(
  if(order_id IS NULL, source,
    first_value(source) OVER (PARTITION BY store_id, period_no, order_id ORDER BY line_id)),
  '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), ''), 'unknown') AS channel
FROM orders_only_ledger
