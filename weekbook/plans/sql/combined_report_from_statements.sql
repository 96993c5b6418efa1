-- Each store's consolidated statement from the statements of its loaded periods.
WITH by_line AS (
  SELECT store_id, line_no, sum(if(line_no = 8, 0, value)::DECIMAL(38, 10))::DOUBLE AS summed,
    arg_min(value, period_no) AS earliest, arg_max(value, period_no) AS latest
  FROM period_statement GROUP BY ALL
), stores AS (
  SELECT store_id, list(summed ORDER BY line_no) AS sums, list(latest ORDER BY line_no) AS last,
    max(earliest) FILTER (line_no = 9) AS opening
  FROM by_line GROUP BY ALL
), sections (store_id, section, figures, warned_lines) AS (
  SELECT store_id, 'financial', sums[:7] || [sums[7] / nullif(sums[3], 0)], []::INT[]
  FROM stores WHERE sums[:7] <> [0, 0, 0, 0, 0, 0, 0]
  UNION ALL
  SELECT store_id, 'inventory',
    [opening] || sums[10:16]
      || [opening, -abs(sums[16]), if(last[19] = 0, opening - sums[16], last[19])],
    [if(sums[13] + sums[14] + sums[15] = sums[16], 0, 8),
      if(last[19] IN (0, opening - sums[16]), 0, 11)]
  FROM stores
  UNION ALL
  SELECT store_id, 'pos', [last[20], sums[12], last[23], last[19], -abs(last[20]), last[26]],
    [if(last[20] - sums[12] = last[23], 0, 3),
      if(last[19] - last[20] = last[26] AND last[26] >= 0, 0, 6)]
  FROM stores
)
SELECT store_id, section, line_no, metric, figures[line_no] AS value,
  list_contains(warned_lines, line_no) AS warned
FROM sections JOIN combined_lines USING (section)
