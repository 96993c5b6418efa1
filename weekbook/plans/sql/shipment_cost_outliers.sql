-- Shipments far above the median of their peers.
WITH shipments AS (
  SELECT DISTINCT charge_id, store_id, period_no, total_quantity,
    shipment_cost::DECIMAL(24, 6) AS shipment_cost
  FROM typed_charges
  WHERE charge_type = 'Shipment Order' AND shipment_cost + total_quantity IS NOT NULL
), centred AS (
  SELECT *, count(*) OVER alike AS peers, median(shipment_cost) OVER alike AS median_cost
  FROM shipments
  WINDOW alike AS (PARTITION BY store_id, total_quantity)
)
SELECT *,
  median(abs(shipment_cost - median_cost)) OVER (PARTITION BY store_id, total_quantity) AS deviation
FROM centred
QUALIFY peers >= 10 AND shipment_cost - median_cost > greatest(6 * deviation, 1)
