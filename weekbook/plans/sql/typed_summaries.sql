-- Saved summary rows with their numbers read, and whether each is its period's first.
SELECT store_id, period_no,
  summary_id = min(summary_id) OVER (PARTITION BY store_id, period_no) AS is_first,
  CASE WHEN regexp_full_match(COLUMNS('^(revenue|.*_(?:collected|total|inventory|sold))$'),
      ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(COLUMNS('^(revenue|.*_(?:collected|total|inventory|sold))$')
      AS DECIMAL(16, 4)) END AS '\1',
  CASE WHEN regexp_full_match(cogs_total, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(cogs_total AS DECIMAL(24, 12)) END AS fine_cogs
FROM saved_summaries
