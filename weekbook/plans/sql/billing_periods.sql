-- Each period's dates and report name.
WITH spans AS (
  SELECT store_id, period_no, regexp_extract(billing_file,
    '(?i)(\d{1,2})\.(\d{1,2})\.(\d{2})\s*to\s*(\d{1,2})\.(\d{1,2})\.(\d{2})',
    ['m1', 'd1', 'y1', 'm2', 'd2', 'y2']) AS span
  FROM period_inputs
  QUALIFY entry_id = max(entry_id) OVER (PARTITION BY store_id, period_no)
), named AS (
  SELECT store_id, period_no,
    try_cast('20' || span.y1 || '-' || span.m1 || '-' || span.d1 AS DATE) AS named_start,
    try_cast('20' || span.y2 || '-' || span.m2 || '-' || span.d2 AS DATE) AS named_end
  FROM spans
), days AS (
  SELECT store_id, period_no,
    CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d)?')
      THEN try_cast(cell[:10] AS DATE) END AS day
  FROM (SELECT *, unnest([order_date, actual_shipment_date]) AS cell FROM warehouse_charges)
), dated AS (
  SELECT *, CASE WHEN named_end - named_start IS NOT NULL THEN 'name'
    WHEN first_day IS NOT NULL THEN 'cells' ELSE 'none' END AS origin
  FROM named FULL JOIN (
    SELECT store_id, period_no, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY ALL
  ) USING (store_id, period_no)
)
SELECT store_id, period_no, if(origin = 'name', named_start, first_day) AS period_start,
  if(origin = 'name', named_end, last_day) AS period_end, origin,
  'Period_Report' || coalesce('_' || period_start || '_to_' || period_end, '') AS report_name
FROM dated
