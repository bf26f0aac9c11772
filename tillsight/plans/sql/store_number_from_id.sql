SELECT the_transaction_id, split_part(the_transaction_id, '-', 2) AS store_number
FROM (SELECT DISTINCT the_transaction_id FROM transaction_detail)
