-- The orders that have no shipment and weren't handed over in person.
SELECT store_id, order_name, first_period, bars, revenue FROM tracked_orders WHERE status = 'open'
