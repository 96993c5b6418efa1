-- Orders by their buyer's first week and the weeks since.
WITH bought AS (
  SELECT *, lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS buyer
  FROM merge_order_book WHERE buyer <> ''
), cohorts AS (
  SELECT store_id, cohort_period, first_period - cohort_period AS weeks_since,
    count(DISTINCT buyer) AS buyers, count(*) AS order_count, coalesce(sum(revenue), 0) AS revenue
  FROM (SELECT *, min(first_period) OVER (PARTITION BY store_id, buyer) AS cohort_period
    FROM bought)
  GROUP BY ALL
)
SELECT this.*, this.buyers / start.buyers AS retention
FROM cohorts this JOIN cohorts start USING (store_id, cohort_period)
WHERE start.weeks_since = 0
