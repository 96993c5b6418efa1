-- The master ledger summed by channel.
WITH sums AS (
  SELECT store_id, period_no, coalesce(channel, source) AS channel,
    coalesce(sum(total - tax - shipping), 0) AS revenue,
    coalesce(sum(shipping), 0) AS shipping_collected, coalesce(sum(tax), 0) AS taxes_collected,
    sum(bar_cogs) AS cogs, coalesce(sum(total_shipping_cost), 0) AS shipment_cost,
    sum(if(exclude_from_bars_sold, 0, total_bars_sold)) AS bars_sold
  FROM master_ledger LEFT JOIN line_channels USING (line_id) GROUP BY ALL
)
SELECT *, revenue + shipping_collected - shipment_cost - cogs AS contribution,
  contribution / nullif(revenue + shipping_collected, 0) AS margin
FROM sums
