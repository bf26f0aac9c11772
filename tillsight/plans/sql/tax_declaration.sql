WITH received AS (
    SELECT DISTINCT * FROM transaction_detail
    WHERE the_date_transaction >= DATE '2021-01-01' AND the_date_transaction < DATE '2023-04-01'
      AND the_transaction_status <> 'canceled'
), rates AS (
    SELECT the_transaction_id, ttx_num_line,
           CASE WHEN count(DISTINCT f_amt_percent) = 1 THEN any_value(f_amt_percent) END AS tax_rate
    FROM transaction_tax
    WHERE txt_tax_name <> 'DKT:DEEE'
    GROUP BY ALL
), lines AS (
    SELECT but_num_business_unit, cnt_country_code, the_date_transaction, cur_code_currency, tax_rate,
           coalesce(sku.sku_idr_sku IS NOT NULL
                    AND (tdt_item_id IN (4000000004, 6000000006, 7000000007)
                         OR (sku_num_sku_r3 = 0 AND tdt_item_id <> 1000000001)), false) AS as_rung_up,
           CASE WHEN as_rung_up THEN f_to_tax_ex_initial ELSE f_to_tax_ex END AS net,
           CASE WHEN as_rung_up THEN f_amt_tax_initial ELSE f_amt_tax END AS tax
    FROM received
    JOIN business_unit USING (but_idr_business_unit)
    LEFT JOIN currency ON currency.cur_idr_currency = received.cur_idr_currency
    LEFT JOIN sku ON sku.sku_idr_sku = received.sku_idr_sku
    LEFT JOIN rates ON rates.the_transaction_id = received.the_transaction_id AND ttx_num_line = tdt_num_line
    WHERE but_num_business_unit IN (787, 1067, 2708, 1944, 1094, 2444, 2426, 580, 2556, 440, 441, 2770, 775,
                                    2635, 2670, 2671, 2627, 770, 2668, 978, 2776, 2698, 404, 745, 2857)
)
SELECT but_num_business_unit, cnt_country_code,
       year(the_date_transaction)::INT AS year, month(the_date_transaction)::INT AS month,
       cur_code_currency, tax_rate,
       count(*) AS line_count,
       coalesce(sum(net), 0) AS amount_excluding_tax,
       coalesce(sum(tax), 0) AS tax_amount,
       count(*) FILTER (abs(tax * 100 - net::DECIMAL(28,4) * tax_rate) > 1) AS mismatched_lines
FROM lines
GROUP BY ALL
