-- The figures of each period's latest entry.
WITH latest AS (
  SELECT store_id, period_no, entry_id,
    CASE WHEN regexp_full_match(COLUMNS('^(.*_inventory|.*_fee|.*_bars)$'),
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      THEN try_cast(COLUMNS('^(.*_inventory|.*_fee|.*_bars)$') AS DECIMAL(16, 4)) END AS '\1'
  FROM period_inputs
  QUALIFY entry_id = max(entry_id) OVER (PARTITION BY store_id, period_no)
)
SELECT store_id, period_no, entry_id,
  trunc(starting_inventory)::BIGINT AS starting_inventory,
  payment_processing_fee,
  coalesce(trunc(pos_bars), 0)::BIGINT AS pos_bars,
  coalesce(trunc(tot_pos_bars), 0)::BIGINT AS tot_pos_bars,
  starting_inventory + payment_processing_fee IS NOT NULL AS complete
FROM latest
