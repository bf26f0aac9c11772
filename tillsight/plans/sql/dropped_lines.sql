WITH scope AS (
    SELECT t.*
    FROM transaction_detail t
    JOIN business_unit b ON b.but_idr_business_unit = t.but_idr_business_unit
    WHERE CAST(t.the_date_transaction AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-03-31'
      AND t.the_transaction_status <> 'canceled'
      AND b.but_num_business_unit IN (787, 1067, 2708, 1944, 1094, 2444, 2426, 580, 2556, 440, 441, 2770, 775, 2635, 2670, 2671, 2627, 770, 2668, 978, 2776, 2698, 404, 745, 2857)
),
lines AS (
    SELECT s.the_transaction_id, s.tdt_num_line,
        NOT bool_or(EXISTS (SELECT 1 FROM sku k WHERE k.sku_idr_sku = s.sku_idr_sku)) AS no_sku,
        NOT bool_or(EXISTS (SELECT 1 FROM currency c WHERE c.cur_idr_currency = s.cur_idr_currency)) AS no_currency,
        bool_or(EXISTS (SELECT 1 FROM sku k WHERE k.sku_idr_sku = s.sku_idr_sku)
                AND EXISTS (SELECT 1 FROM currency c WHERE c.cur_idr_currency = s.cur_idr_currency)) AS both_found
    FROM scope s
    GROUP BY s.the_transaction_id, s.tdt_num_line
),
flagged AS (
    SELECT l.*,
        NOT EXISTS (SELECT 1 FROM delivery_detail d WHERE d.the_transaction_id = l.the_transaction_id) AS no_delivery,
        NOT EXISTS (SELECT 1 FROM transaction_tender p JOIN tender_type y ON y.tnt_idr_tender_type = p.tnt_idr_tender_type
                    WHERE p.the_transaction_id = l.the_transaction_id) AS no_tender
    FROM lines l
)
SELECT the_transaction_id, tdt_num_line, no_sku, no_currency, no_delivery, no_tender
FROM flagged
WHERE NOT (both_found AND NOT no_delivery AND NOT no_tender)
