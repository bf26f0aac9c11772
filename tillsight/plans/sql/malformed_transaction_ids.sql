SELECT the_transaction_id, count(*) AS line_count
FROM transaction_detail
WHERE NOT regexp_full_match(the_transaction_id, '[0-9]+-[0-9]+-[0-9]+')
GROUP BY the_transaction_id
