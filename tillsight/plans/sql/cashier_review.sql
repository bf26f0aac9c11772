WITH marked AS (
    SELECT but_num_business_unit, the_num_operator AS cashier_id, the_transaction_id,
           the_transaction_status = 'canceled' AS is_canceled,
           tdt_type_detail = 'return' AS is_return,
           CASE WHEN sku.sku_idr_sku IS NOT NULL
                 AND (tdt_item_id IN (4000000004, 6000000006, 7000000007)
                      OR (sku_num_sku_r3 = 0 AND tdt_item_id <> 1000000001))
                THEN f_amt_discount_initial ELSE f_amt_discount END <> 0 AS is_discounted
    FROM transaction_detail
    JOIN business_unit USING (but_idr_business_unit)
    LEFT JOIN sku ON sku.sku_idr_sku = transaction_detail.sku_idr_sku
    WHERE the_date_transaction >= DATE '2021-01-01' AND the_date_transaction < DATE '2023-04-01'
      AND but_num_business_unit IN (787, 1067, 2708, 1944, 1094, 2444, 2426, 580, 2556, 440, 441, 2770, 775,
                                    2635, 2670, 2671, 2627, 770, 2668, 978, 2776, 2698, 404, 745, 2857)
), cashiers AS (
    SELECT but_num_business_unit, cashier_id,
           count(DISTINCT the_transaction_id) AS receipts,
           count(DISTINCT the_transaction_id) FILTER (is_canceled) AS canceled_receipts,
           count(DISTINCT the_transaction_id) FILTER (is_return) AS return_receipts,
           count(DISTINCT the_transaction_id) FILTER (is_discounted) AS discount_receipts
    FROM marked
    GROUP BY ALL
)
SELECT one.but_num_business_unit, one.cashier_id, one.receipts,
       one.canceled_receipts, one.return_receipts, one.discount_receipts,
       one.receipts * (sum(other.canceled_receipts) / sum(other.receipts)) AS expected_canceled_receipts,
       one.receipts * (sum(other.return_receipts) / sum(other.receipts)) AS expected_return_receipts,
       one.receipts * (sum(other.discount_receipts) / sum(other.receipts)) AS expected_discount_receipts
FROM cashiers AS one
LEFT JOIN cashiers AS other
       ON other.but_num_business_unit = one.but_num_business_unit AND other.cashier_id IS DISTINCT FROM one.cashier_id
GROUP BY one.but_num_business_unit, one.cashier_id, one.receipts,
         one.canceled_receipts, one.return_receipts, one.discount_receipts
