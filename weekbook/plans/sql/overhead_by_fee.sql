-- Overhead by charge type and fee.
SELECT store_id, period_no, coalesce(charge_type, 'N/A') AS charge_type, fee, count(*) AS charges,
  sum(amount) AS amount
FROM typed_charges UNPIVOT (amount FOR fee IN (handling_fee, total_shipping_cost, packaging,
  ltl_freight, label_fee, receiving_fee, returns_fee, storage_fee))
WHERE kind = 'overhead'
GROUP BY ALL
