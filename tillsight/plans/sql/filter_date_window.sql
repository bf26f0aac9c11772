SELECT * FROM transaction_detail
WHERE CAST(the_date_transaction AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2023-03-31'
