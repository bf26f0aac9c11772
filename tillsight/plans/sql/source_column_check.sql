SELECT 'transaction_detail' AS table_name,
    (SELECT count(*) FROM transaction_detail) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('the_transaction_id'), ('tdt_num_line'), ('the_date_transaction'), ('the_transaction_status'), ('the_num_operator'), ('the_to_type'), ('tdt_type_detail'), ('tdt_date_to_ordered'), ('tdt_item_id'), ('tdt_serial_number_rfid'), ('sku_idr_sku'), ('cur_idr_currency'), ('but_idr_business_unit'), ('f_qty_item'), ('f_qty_item_initial'), ('f_amt_tax'), ('f_amt_tax_initial'), ('f_to_tax_ex'), ('f_to_tax_ex_initial'), ('f_to_tax_in'), ('f_to_tax_in_initial'), ('f_amt_discount'), ('f_amt_discount_initial'), ('f_pri_regular_sales_unit')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'transaction_detail')), '') AS missing_columns
UNION ALL
SELECT 'sku' AS table_name,
    (SELECT count(*) FROM sku) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('sku_idr_sku'), ('sku_num_sku_r3'), ('sku_ean_num'), ('mdl_num_model'), ('mdl_label'), ('fam_idr_family'), ('family_label'), ('unv_num_univers'), ('unv_label')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'sku')), '') AS missing_columns
UNION ALL
SELECT 'delivery_detail' AS table_name,
    (SELECT count(*) FROM delivery_detail) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('the_transaction_id'), ('rdt_idr_reallocated_digital_type')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'delivery_detail')), '') AS missing_columns
UNION ALL
SELECT 'currency' AS table_name,
    (SELECT count(*) FROM currency) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('cur_idr_currency'), ('cur_code_currency')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'currency')), '') AS missing_columns
UNION ALL
SELECT 'business_unit' AS table_name,
    (SELECT count(*) FROM business_unit) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('but_idr_business_unit'), ('but_num_business_unit'), ('but_num_typ_but'), ('but_name_business_unit'), ('cnt_country_code')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'business_unit')), '') AS missing_columns
UNION ALL
SELECT 'transaction_tender' AS table_name,
    (SELECT count(*) FROM transaction_tender) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('the_transaction_id'), ('tnt_idr_tender_type')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'transaction_tender')), '') AS missing_columns
UNION ALL
SELECT 'tender_type' AS table_name,
    (SELECT count(*) FROM tender_type) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('tnt_idr_tender_type'), ('tnt_tender_type'), ('tnt_tender_group')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'tender_type')), '') AS missing_columns
UNION ALL
SELECT 'transaction_tax' AS table_name,
    (SELECT count(*) FROM transaction_tax) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('the_transaction_id'), ('ttx_num_line'), ('txt_tax_name'), ('f_amt_percent')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'transaction_tax')), '') AS missing_columns
UNION ALL
SELECT 'day_calendar' AS table_name,
    (SELECT count(*) FROM day_calendar) AS row_count,
    coalesce((SELECT string_agg(r.c, ',' ORDER BY r.c) FROM (VALUES ('day_id_day'), ('day_id_day_comp')) r(c)
              WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                WHERE table_name = 'day_calendar')), '') AS missing_columns
