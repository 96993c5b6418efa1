-- Bars per pack in each saved summary and in its ledger.
WITH stated AS (
  SELECT store_id, period_no, unnest(['case', 'box', 'bar']) AS pack, unnest([168, 7, 1]) AS size,
    unnest([cases_sold, boxes_sold, singles_sold]) AS units
  FROM typed_summaries WHERE is_first
), recount AS (
  SELECT store_id, period_no, box_or_bar_or_case AS pack, sum(line_item_quantity) AS quantity
  FROM upgrade_saved_ledger
  WHERE upper(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
      IS DISTINCT FROM 'SENT TO SALES TEAM'
    AND lower(regexp_replace(source, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
      IS DISTINCT FROM 'sales_team'
  GROUP BY ALL
)
SELECT store_id, period_no, pack, coalesce(trunc(units), 0)::BIGINT * size AS summary_bars,
  coalesce(trunc(quantity), 0)::BIGINT * size AS ledger_bars, summary_bars = ledger_bars AS ok,
  CASE WHEN NOT ok THEN 'Mismatch: master-derived bars=' || ledger_bars END AS note
FROM stated LEFT JOIN recount USING (store_id, period_no, pack)
