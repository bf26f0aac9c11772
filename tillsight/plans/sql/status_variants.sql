WITH per_value AS (
    SELECT the_transaction_status, count(*) AS line_count, lower(trim(translate(the_transaction_status, 'àâäáãåçéèêëíìîïñóòôöõúùûüýÿÀÂÄÁÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ', 'aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY'))) AS folded
    FROM transaction_detail WHERE the_transaction_status IS NOT NULL GROUP BY the_transaction_status
)
SELECT the_transaction_status, folded, line_count, the_transaction_status <> 'canceled' AS kept_by_report
FROM per_value
WHERE folded IN (SELECT folded FROM per_value GROUP BY folded HAVING count(*) > 1)
