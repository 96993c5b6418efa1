-- Orders paid before or after their period's dates, and those for which that isn't known.
WITH measured AS (
  SELECT *, least(period_start, period_end) AS opens, greatest(period_start, period_end) AS closes
  FROM order_heads LEFT JOIN payment_times USING (paid_at)
    LEFT JOIN billing_periods USING (store_id, period_no)
)
SELECT store_id, period_no, order_name,
  CASE WHEN opens IS NULL THEN 'undated_period' WHEN paid_day IS NULL THEN 'no_paid_day'
    WHEN paid_day < opens THEN 'paid_before'
    WHEN paid_day > closes THEN 'paid_after' END AS finding,
  coalesce(origin, 'none') AS origin, paid_day,
  (paid_day - if(paid_day < opens, opens, closes))::INT AS days_outside, revenue
FROM measured
WHERE finding IS NOT NULL
