-- Overhead and payment fee shared out by largest remainder.
WITH weights AS (
  SELECT store_id, period_no, order_name,
    if(max(o.revenue) OVER (PARTITION BY store_id, period_no) > 0, greatest(o.revenue, 0), 1)
      AS weight,
    round((overhead_cost + coalesce(payment_processing_fee, 0)) * 100)::HUGEINT AS pool
  FROM order_heads o JOIN period_summary USING (store_id, period_no)
), shares AS (
  SELECT *, abs(pool) * (weight * 10000)::HUGEINT AS claim,
    sum((weight * 10000)::HUGEINT) OVER (PARTITION BY store_id, period_no) AS divisor
  FROM weights
)
SELECT store_id, period_no, order_name, weight,
  (sign(pool) * (claim // divisor + if(
    row_number() OVER (PARTITION BY store_id, period_no ORDER BY claim % divisor DESC, order_name)
      <= abs(pool) - sum(claim // divisor) OVER (PARTITION BY store_id, period_no),
    1, 0)))::BIGINT AS allocated_cents
FROM shares
