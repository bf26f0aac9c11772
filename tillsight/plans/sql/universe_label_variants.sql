WITH per_value AS (
    SELECT unv_label, count(*) AS article_count, lower(trim(translate(unv_label, 'àâäáãåçéèêëíìîïñóòôöõúùûüýÿÀÂÄÁÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜÝ', 'aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY'))) AS folded
    FROM sku WHERE unv_label IS NOT NULL GROUP BY unv_label
)
SELECT unv_label, folded, article_count
FROM per_value
WHERE folded IN (SELECT folded FROM per_value GROUP BY folded HAVING count(*) > 1)
