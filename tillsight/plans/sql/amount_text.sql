SELECT the_transaction_id, tdt_num_line, f_to_tax_in,
    CASE WHEN round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3) IS NULL THEN NULL
         WHEN abs(round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3)) >= 1000000000 THEN (CASE WHEN round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3) < 0 THEN '-' ELSE ' ' END) || '### ### ###.###'
         ELSE lpad((CASE WHEN round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3) < 0 THEN '-' ELSE '' END)
                   || replace(format('{:,}', CAST(trunc(abs(round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3))) AS BIGINT)), ',', ' ')
                   || right(CAST(CAST(abs(round(CAST(f_to_tax_in AS DECIMAL(38, 4)), 3)) AS DECIMAL(38, 3)) AS VARCHAR), 4), 16, ' ')
    END AS amount_text
FROM transaction_detail
