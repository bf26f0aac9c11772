WITH payments AS (
    SELECT DISTINCT p.the_transaction_id, y.tnt_tender_type AS mop, y.tnt_tender_group
    FROM transaction_tender p JOIN tender_type y ON y.tnt_idr_tender_type = p.tnt_idr_tender_type
),
multi AS (
    SELECT the_transaction_id, count(*) AS payment_count,
        string_agg(coalesce(mop, ''), ',' ORDER BY coalesce(mop, '')) AS mops
    FROM payments GROUP BY the_transaction_id HAVING count(*) > 1
)
SELECT m.the_transaction_id, m.payment_count, m.mops, t.line_count
FROM multi m
JOIN (SELECT the_transaction_id, count(*) AS line_count FROM transaction_detail GROUP BY the_transaction_id) t
    ON t.the_transaction_id = m.the_transaction_id
