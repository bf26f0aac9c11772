SELECT t.the_transaction_id, t.tdt_num_line, t.sku_idr_sku, s.sku_num_sku_r3, s.fam_idr_family, s.unv_label,
    c.cur_code_currency, b.but_num_business_unit, b.but_name_business_unit, b.cnt_country_code, b.but_num_typ_but
FROM transaction_detail t
JOIN sku s ON s.sku_idr_sku = t.sku_idr_sku
JOIN currency c ON c.cur_idr_currency = t.cur_idr_currency
JOIN business_unit b ON b.but_idr_business_unit = t.but_idr_business_unit
