-- The order book and each order's fulfilment side by side.
SELECT * FROM merge_order_book JOIN order_fulfilment USING (store_id, order_name, first_period)
