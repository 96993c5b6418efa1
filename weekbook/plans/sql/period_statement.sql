-- The 26 lines of every period that has a fee and an opening stock.
WITH labels (line_no, label, pack, pack_bars) AS (VALUES
  (1, 'Revenue', NULL, NULL),
  (2, '+ Shipping collected', NULL, NULL),
  (3, 'Gross Revenue', NULL, NULL),
  (4, '+ Taxes Collected', NULL, NULL),
  (5, '- COGS', NULL, NULL),
  (6, '- Total 3PL Costs (shipping, receiving, payment processing fee)', NULL, NULL),
  (7, 'Gross Profit', NULL, NULL),
  (8, 'Gross Margin', NULL, NULL),
  (9, 'Starting Inventory (bars)', NULL, NULL),
  (10, 'Cases Sold/Sent Out This Period', NULL, NULL),
  (11, 'Boxes Sold/Sent Out This Period', NULL, NULL),
  (12, 'Single Bars Sold/Sent Out This Period', NULL, NULL),
  (13, 'Case Bars Sold/Sent Out (case * 168 bars)', 'case', 168),
  (14, '+ Box Bars Sold/Sent Out (box * 7 bars)', 'box', 7),
  (15, '+ Single Bars Sold/Sent Out (single * 1 bar)', 'bar', 1),
  (16, 'Total Inventory Sold (bars)', NULL, NULL),
  (17, 'Starting Inventory (bars)', NULL, NULL),
  (18, '- Total Inventory Sold (bars)', NULL, NULL),
  (19, 'Ending Inventory (bars)', NULL, NULL),
  (20, 'Total POS Bars that were given to sales members', NULL, NULL),
  (21, 'Bars to be sold (POS)', NULL, NULL),
  (22, '- Single Bars Sold/Sent Out', NULL, NULL),
  (23, 'Bars outstanding (POS)', NULL, NULL),
  (24, 'Ending Inventory (bars)', NULL, NULL),
  (25, '- Bars given out to Sales Members', NULL, NULL),
  (26, 'Bars left at 3PL', NULL, NULL)
), lines AS (
  SELECT store_id, period_no, unnest(range(1, 27))::INT AS line_no, unnest([
    revenue, shipping_collected, revenue + shipping_collected, taxes_collected, -abs(cogs),
    -abs(fulfilment_cost), gross_profit, gross_profit / nullif(revenue + shipping_collected, 0),
    starting_inventory, trunc(cases_sold), trunc(boxes_sold), p.singles_sold,
    trunc(cases_sold) * 168, trunc(boxes_sold) * 7, p.singles_sold, trunc(bars_sold),
    starting_inventory, -abs(trunc(bars_sold)), p.ending_inventory,
    pos_issued, pos_to_sell, p.singles_sold, pos_outstanding, p.ending_inventory, -abs(pos_issued),
    warehouse_bars]) AS value
  FROM period_summary JOIN pos_position p USING (store_id, period_no)
  WHERE payment_processing_fee IS NOT NULL AND starting_inventory IS NOT NULL
), recount AS (
  SELECT store_id, period_no, box_or_bar_or_case AS pack,
    trunc(sum(line_item_quantity))::BIGINT AS units
  FROM master_ledger
  WHERE upper(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
      IS DISTINCT FROM 'SENT TO SALES TEAM'
    AND lower(regexp_replace(source, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
      IS DISTINCT FROM 'sales_team'
  GROUP BY ALL
)
SELECT store_id, period_no, line_no, label, value,
  CASE WHEN line_no = 26 AND value < 0 THEN 'Negative at 3PL: ' || value::BIGINT
    WHEN coalesce(units, 0) * pack_bars <> value
      THEN 'Mismatch: master-derived bars=' || coalesce(units, 0) * pack_bars END AS warning
FROM lines JOIN labels USING (line_no) LEFT JOIN recount USING (store_id, period_no, pack)
