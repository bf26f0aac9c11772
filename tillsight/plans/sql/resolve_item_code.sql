SELECT t.the_transaction_id, t.tdt_num_line, t.tdt_item_id, s.sku_num_sku_r3,
    CASE WHEN t.tdt_item_id IN (4000000004, 6000000006, 7000000007) THEN t.tdt_item_id ELSE s.sku_num_sku_r3 END AS item_code
FROM transaction_detail t JOIN sku s ON s.sku_idr_sku = t.sku_idr_sku
