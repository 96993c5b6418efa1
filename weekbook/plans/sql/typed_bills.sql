-- The rows of original bills (null revision) and reissued ones, typed and classified.
WITH cells AS (
  SELECT charge_id, store_id, period_no, revision,
    CASE WHEN COLUMNS('^(charge_type|.*order.*|actual_shipment_date|description)$') NOT IN
    ('', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#NA', '#N/A N/A', 'NULL', 'null', 'None',
     'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
      THEN COLUMNS('^(charge_type|.*order.*|actual_shipment_date|description)$') END AS '\1',
    CASE WHEN regexp_full_match(
        COLUMNS('^(total_.*|.*_fee|custom_discount|packaging|ltl_freight)$'),
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      THEN try_cast(COLUMNS('^(total_.*|.*_fee|custom_discount|packaging|ltl_freight)$')
        AS DECIMAL(16, 4))::DECIMAL(19, 4) END AS '\1'
  FROM (SELECT * FROM warehouse_charges UNION ALL BY NAME SELECT * FROM corrected_charges)
)
SELECT *,
  CASE WHEN charge_type = 'Shipment Order' AND store_order_number IS NULL THEN 'sample'
    WHEN charge_type = 'Shipment Order' THEN 'order_shipment'
    WHEN lower(charge_type) = 'shipment order' THEN 'miscased'
    ELSE 'overhead' END AS kind,
  list_sum([handling_fee, total_shipping_cost, packaging]) AS shipment_cost,
  coalesce(list_sum([handling_fee, total_shipping_cost, packaging, ltl_freight, label_fee,
    receiving_fee, returns_fee, storage_fee]), 0) AS billed
FROM cells
