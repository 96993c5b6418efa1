-- Each store's latest warehouse stock in weeks of sales, and the cases short of eight weeks.
SELECT store_id, period_no, warehouse_bars, rate,
  CASE WHEN rate > 0 THEN greatest(warehouse_bars, 0) / rate END AS weeks_of_cover,
  greatest(ceil(round(8 * rate - warehouse_bars, 7) / 168), 0)::BIGINT AS cases_to_order
FROM pos_position JOIN weekly_sales_rate USING (store_id, period_no)
WHERE warehouse_bars IS NOT NULL
QUALIFY period_no = max(period_no) OVER (PARTITION BY store_id)
