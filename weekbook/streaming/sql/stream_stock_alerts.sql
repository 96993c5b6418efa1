-- The periods whose orders take half or more of the opening stock.
SELECT store_id, period_no, starting_inventory, sum(total_bars_sold) AS bars_ordered,
  starting_inventory - bars_ordered AS remaining, if(remaining <= 0, 'out', 'low') AS level
FROM orders_only_ledger JOIN merge_period_inputs USING (store_id, period_no)
GROUP BY store_id, period_no, starting_inventory
HAVING remaining <= greatest(bars_ordered, 0)
