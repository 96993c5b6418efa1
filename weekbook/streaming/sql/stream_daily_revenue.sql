-- Payments per store and UTC day.
SELECT store_id, utc_day AS paid_date, count(*) AS payments,
  coalesce(sum(total - taxes - shipping), 0) AS revenue,
  coalesce(sum(shipping), 0) AS shipping_collected, coalesce(sum(taxes), 0) AS taxes_collected
FROM typed_lines JOIN payment_times USING (paid_at)
GROUP BY ALL
