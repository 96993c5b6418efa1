-- Statement lines with escaped labels and formatted values.
WITH rounded AS (
  SELECT *,
    CASE WHEN contains(lower(label), 'margin') THEN 'percent'
      WHEN regexp_matches(lower(label), 'revenue|tax|cogs|shipping|profit|cost') THEN 'money'
      ELSE 'count' END AS kind,
    round(value::VARCHAR::DECIMAL(32, 10)
      * MAP {'percent': 10000, 'money': 100, 'count': 1}[kind])::HUGEINT AS digits
  FROM period_statement
)
SELECT store_id, period_no, line_no,
  if(label[1] IN ('=', '+', '-'), '''' || label, label) AS label, kind,
  coalesce(if(digits < 0, '-', '') || CASE kind
    WHEN 'money' THEN format('${:,}.{:02d}', abs(digits) // 100, abs(digits) % 100)
    WHEN 'percent' THEN format('{}.{:02d}%', abs(digits) // 100, abs(digits) % 100)
    ELSE format('{:,}', abs(digits)) END, 'N/A') AS shown
FROM rounded
