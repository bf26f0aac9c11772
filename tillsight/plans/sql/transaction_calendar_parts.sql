SELECT the_transaction_id, the_date_transaction,
    CAST(year(the_date_transaction) AS INTEGER) AS year,
    CAST(month(the_date_transaction) AS INTEGER) AS month,
    CAST(weekofyear(the_date_transaction) AS INTEGER) AS week,
    CAST(the_date_transaction AS DATE) AS transaction_day
FROM (SELECT DISTINCT the_transaction_id, the_date_transaction FROM transaction_detail)
