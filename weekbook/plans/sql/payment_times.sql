-- Each valid payment time with its day as written and its day in UTC.
SELECT DISTINCT paid_at, try_cast(paid_at[:10] AS DATE) AS paid_day,
  make_timestamp(epoch_us(try_strptime(paid_at, '%Y-%m-%d %H:%M:%S %z')))::DATE AS utc_day
FROM order_lines
WHERE regexp_full_match(paid_at,
    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]([01]\d|2[0-3])[0-5]\d')
  AND paid_day IS NOT NULL
