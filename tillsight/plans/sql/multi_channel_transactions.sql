WITH channels AS (
    SELECT DISTINCT the_transaction_id,
        CASE WHEN rdt_idr_reallocated_digital_type IN (0, 2, 6, 7, 8, 9) THEN 'INSTORE'
             WHEN rdt_idr_reallocated_digital_type IN (1, 3, 4, 5, 10) THEN 'OUTSTORE' END AS type_canal
    FROM delivery_detail
),
multi AS (
    SELECT the_transaction_id, count(*) AS channel_count,
        string_agg(coalesce(type_canal, ''), ',' ORDER BY coalesce(type_canal, '')) AS channels
    FROM channels GROUP BY the_transaction_id HAVING count(*) > 1
)
SELECT m.the_transaction_id, m.channel_count, m.channels, t.line_count
FROM multi m
JOIN (SELECT the_transaction_id, count(*) AS line_count FROM transaction_detail GROUP BY the_transaction_id) t
    ON t.the_transaction_id = m.the_transaction_id
