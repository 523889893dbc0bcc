WITH statements AS (
    SELECT source_file, count(*) AS n, sum(amount_brl) AS total,
           list_sort(list((purchase_date, holder, card_last4, category, merchant,
                           installment_label, amount_brl, amount_usd, fx_rate))) AS charges
    FROM {{clean_transactions}}
    GROUP BY source_file
)
SELECT source_file,
       first(source_file) OVER (PARTITION BY charges ORDER BY length(source_file), source_file)
           AS copy_of,
       n, total
FROM statements
QUALIFY source_file <> copy_of
