-- Orders whose amounts don't add up or can't be checked.
WITH gaps AS (
  SELECT store_id, period_no, order_name, line_count, goods,
    subtotal - (goods - discount) AS subtotal_gap, total - (subtotal + shipping + tax) AS total_gap
  FROM order_heads
)
SELECT *,
  CASE WHEN abs(subtotal_gap) > 0.01 OR abs(total_gap) > 0.01 THEN 'mismatch'
    WHEN subtotal_gap IS NULL OR total_gap IS NULL THEN 'incomplete' END AS problem
FROM gaps
WHERE problem IS NOT NULL
