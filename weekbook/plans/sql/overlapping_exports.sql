-- Orders that an earlier export already held.
SELECT this.store_id, this.period_no, this.order_name, before.period_no AS previous_period,
  this.summed_revenue AS recounted_revenue, this.bars AS recounted_bars,
  this.total IS DISTINCT FROM before.total AS total_changed
FROM order_heads this
ASOF JOIN order_heads before ON before.store_id = this.store_id
  AND before.order_name = this.order_name AND before.period_no < this.period_no
