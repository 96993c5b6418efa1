-- The shipments that name an order, with the day they left if that is valid.
SELECT * REPLACE (coalesce(total_quantity, 0) AS total_quantity), store_order_number AS order_name,
  CASE WHEN regexp_full_match(actual_shipment_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d)?')
    THEN try_cast(actual_shipment_date[:10] AS DATE) END AS shipped_day
FROM typed_charges
WHERE kind = 'order_shipment'
