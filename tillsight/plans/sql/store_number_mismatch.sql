SELECT DISTINCT t.the_transaction_id, split_part(t.the_transaction_id, '-', 2) AS store_number, b.but_num_business_unit
FROM transaction_detail t
JOIN business_unit b ON b.but_idr_business_unit = t.but_idr_business_unit
WHERE split_part(t.the_transaction_id, '-', 2) <> CAST(b.but_num_business_unit AS VARCHAR)
