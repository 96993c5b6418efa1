-- Each store's latest sales-team position and all its singles sold.
SELECT store_id, report_id AS latest_report_id,
  coalesce(trunc(pos_issued), 0)::BIGINT AS pos_issued,
  coalesce(sum(trunc(pos_singles_sold)) OVER store, 0)::BIGINT AS pos_singles_sold,
  coalesce(trunc(pos_outstanding), 0)::BIGINT AS pos_outstanding,
  coalesce(trunc(ending_inventory), 0)::BIGINT AS ending_inventory,
  coalesce(trunc(warehouse_bars), 0)::BIGINT AS warehouse_bars
FROM report_stock_metrics JOIN report_periods USING (report_id, store_id)
WINDOW store AS (PARTITION BY store_id)
QUALIFY position = max(position) OVER store
