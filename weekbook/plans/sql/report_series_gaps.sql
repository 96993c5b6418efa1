-- The days between each dated report and the store's earlier ones.
SELECT report_id, store_id, period_start, period_end,
  max(period_end) OVER (PARTITION BY store_id ORDER BY position
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
  (period_start - covered_until - 1)::INT AS gap_days,
  CASE sign(gap_days) WHEN 0 THEN 'adjacent' WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap'
    ELSE 'first' END AS status
FROM report_periods
WHERE period_start <= period_end
