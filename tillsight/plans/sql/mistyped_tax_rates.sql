SELECT the_transaction_id, ttx_num_line, txt_tax_name, f_amt_percent,
    CASE WHEN round(f_amt_percent, 2) IS NULL THEN NULL
         WHEN abs(round(f_amt_percent, 2)) >= 100 THEN (CASE WHEN round(f_amt_percent, 2) < 0 THEN '-' ELSE ' ' END) || '##.##'
         ELSE lpad((CASE WHEN round(f_amt_percent, 2) < 0 THEN '-' ELSE '' END)
                   || CAST(CAST(abs(round(f_amt_percent, 2)) AS DECIMAL(18, 2)) AS VARCHAR), 6, ' ')
    END AS tax_rate
FROM transaction_tax
WHERE f_amt_percent < 0 OR f_amt_percent >= 100
