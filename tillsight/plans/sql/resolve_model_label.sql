SELECT t.the_transaction_id, t.tdt_num_line, t.tdt_item_id,
    CASE WHEN t.tdt_item_id = 4000000004 THEN 'Livraison a domicile'
         WHEN t.tdt_item_id = 6000000006 THEN 'Bon de location'
         WHEN t.tdt_item_id = 7000000007 THEN 'Commande borne'
         ELSE s.mdl_label END AS model_label
FROM transaction_detail t JOIN sku s ON s.sku_idr_sku = t.sku_idr_sku
