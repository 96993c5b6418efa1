-- Orders by month of payment, with the year's running tax.
WITH months AS (
  SELECT store_id, coalesce(strftime(paid_day, '%Y-%m'), 'undated') AS paid_month,
    count(*) AS order_count, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(shipping), 0) AS shipping_collected, coalesce(sum(tax), 0) AS taxes_collected
  FROM merge_order_book LEFT JOIN payment_times USING (paid_at) GROUP BY ALL
)
SELECT *, CASE WHEN paid_month <> 'undated' THEN sum(taxes_collected)
  OVER (PARTITION BY store_id, paid_month[:4] ORDER BY paid_month) END AS taxes_year_to_date
FROM months
