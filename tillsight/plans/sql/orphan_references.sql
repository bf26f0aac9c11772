SELECT 'detail_sku' AS check_name, count(*) AS orphan_rows FROM transaction_detail t
WHERE NOT EXISTS (SELECT 1 FROM sku s WHERE s.sku_idr_sku = t.sku_idr_sku)
UNION ALL
SELECT 'detail_currency', count(*) FROM transaction_detail t
WHERE NOT EXISTS (SELECT 1 FROM currency c WHERE c.cur_idr_currency = t.cur_idr_currency)
UNION ALL
SELECT 'detail_business_unit', count(*) FROM transaction_detail t
WHERE NOT EXISTS (SELECT 1 FROM business_unit b WHERE b.but_idr_business_unit = t.but_idr_business_unit)
UNION ALL
SELECT 'detail_delivery', count(*) FROM transaction_detail t
WHERE NOT EXISTS (SELECT 1 FROM delivery_detail d WHERE d.the_transaction_id = t.the_transaction_id)
UNION ALL
SELECT 'detail_tender', count(*) FROM transaction_detail t
WHERE NOT EXISTS (SELECT 1 FROM transaction_tender p JOIN tender_type y ON y.tnt_idr_tender_type = p.tnt_idr_tender_type
                  WHERE p.the_transaction_id = t.the_transaction_id)
UNION ALL
SELECT 'delivery_detail', count(*) FROM delivery_detail d
WHERE NOT EXISTS (SELECT 1 FROM transaction_detail t WHERE t.the_transaction_id = d.the_transaction_id)
UNION ALL
SELECT 'tender_type', count(*) FROM transaction_tender p
WHERE NOT EXISTS (SELECT 1 FROM tender_type y WHERE y.tnt_idr_tender_type = p.tnt_idr_tender_type)
UNION ALL
SELECT 'tax_line', count(*) FROM transaction_tax x
WHERE NOT EXISTS (SELECT 1 FROM transaction_detail t
                  WHERE t.the_transaction_id = x.the_transaction_id AND t.tdt_num_line = x.ttx_num_line)
