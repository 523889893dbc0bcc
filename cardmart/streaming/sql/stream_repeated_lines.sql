WITH lines AS (
    SELECT *,
           first(source_file) OVER (
               PARTITION BY purchase_date, holder, card_last4, category, merchant,
                            installment_label, amount_brl, amount_usd, fx_rate
               ORDER BY received_at, source_file
           ) AS first_file
    FROM {{clean_transactions}}
    JOIN statement_lines USING (source_file, line_no)
)
SELECT purchase_date, holder, card_last4, category, merchant, installment_label,
       amount_brl, amount_usd, fx_rate, count(DISTINCT source_file) AS files, first_file,
       count(*) FILTER (source_file = first_file) AS n_kept,
       count(*) FILTER (source_file <> first_file) AS n_repeated
FROM lines
GROUP BY ALL
HAVING files > 1
