SELECT 'transaction_detail' AS table_name, (SELECT count(*) FROM transaction_detail) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_detail)) AS distinct_rows,
    (SELECT count(*) FROM transaction_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_detail)) AS extra_copies
UNION ALL
SELECT 'sku' AS table_name, (SELECT count(*) FROM sku) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sku)) AS distinct_rows,
    (SELECT count(*) FROM sku) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku)) AS extra_copies
UNION ALL
SELECT 'delivery_detail' AS table_name, (SELECT count(*) FROM delivery_detail) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_detail)) AS distinct_rows,
    (SELECT count(*) FROM delivery_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_detail)) AS extra_copies
UNION ALL
SELECT 'currency' AS table_name, (SELECT count(*) FROM currency) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM currency)) AS distinct_rows,
    (SELECT count(*) FROM currency) - (SELECT count(*) FROM (SELECT DISTINCT * FROM currency)) AS extra_copies
UNION ALL
SELECT 'business_unit' AS table_name, (SELECT count(*) FROM business_unit) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM business_unit)) AS distinct_rows,
    (SELECT count(*) FROM business_unit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM business_unit)) AS extra_copies
UNION ALL
SELECT 'transaction_tender' AS table_name, (SELECT count(*) FROM transaction_tender) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_tender)) AS distinct_rows,
    (SELECT count(*) FROM transaction_tender) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_tender)) AS extra_copies
UNION ALL
SELECT 'tender_type' AS table_name, (SELECT count(*) FROM tender_type) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_type)) AS distinct_rows,
    (SELECT count(*) FROM tender_type) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_type)) AS extra_copies
UNION ALL
SELECT 'transaction_tax' AS table_name, (SELECT count(*) FROM transaction_tax) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_tax)) AS distinct_rows,
    (SELECT count(*) FROM transaction_tax) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_tax)) AS extra_copies
UNION ALL
SELECT 'day_calendar' AS table_name, (SELECT count(*) FROM day_calendar) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM day_calendar)) AS distinct_rows,
    (SELECT count(*) FROM day_calendar) - (SELECT count(*) FROM (SELECT DISTINCT * FROM day_calendar)) AS extra_copies
