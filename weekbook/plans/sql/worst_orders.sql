-- Each store's ten orders with the greatest loss.
WITH losses AS (
  SELECT *, round(-(profit::VARCHAR::DECIMAL(30, 9)), 2) AS loss FROM order_margins WHERE loss > 0
)
SELECT store_id,
  row_number() OVER (PARTITION BY store_id ORDER BY loss DESC, order_name)::INT AS place,
  order_name, gross_revenue, shipment_cost, loss,
  loss / sum(loss) OVER (PARTITION BY store_id) AS share_of_losses
FROM losses
QUALIFY place <= 10
