-- Each reissued bill's latest revision against the original.
WITH printed AS (
  SELECT store_id, period_no, charge_id, revision, billed, count(*) AS copies,
    [coalesce(fee, 0) FOR fee IN [handling_fee, total_shipping_cost, packaging, ltl_freight,
      label_fee, receiving_fee, returns_fee, storage_fee]] AS fees
  FROM typed_bills GROUP BY ALL
), revised AS (
  SELECT * FROM printed QUALIFY revision = max(revision) OVER (PARTITION BY store_id, period_no)
), original AS (
  SELECT * FROM printed SEMI JOIN revised USING (store_id, period_no) WHERE revision IS NULL
)
SELECT store_id, period_no, charge_id,
  original.billed AS billed_before, coalesce(original.copies, 0) AS copies_before,
  revised.billed AS billed_after, coalesce(revised.copies, 0) AS copies_after,
  coalesce(billed_after, 0) * copies_after - coalesce(billed_before, 0) * copies_before
    AS difference,
  CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed'
    WHEN original.fees <> revised.fees THEN 'repriced'
    WHEN copies_before <> copies_after THEN 'reprinted' END AS change
FROM original FULL JOIN revised USING (store_id, period_no, charge_id)
WHERE change IS NOT NULL
