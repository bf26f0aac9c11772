SELECT * FROM transaction_detail
WHERE the_transaction_status IS NOT NULL AND the_transaction_status <> 'canceled'
