WITH matrix AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, due_month AS statement_month,
           date_diff('month', purchase_month, due_month) AS lag_months,
           count(*) AS n, sum(amount_brl) AS total,
           sum(if(installment_count > 1, amount_brl, 0)) AS installment_total
    FROM {{clean_transactions}}
    JOIN {{regular_statements}} USING (source_file)
    WHERE amount_brl > 0
    GROUP BY ALL
)
SELECT *, total / sum(total) OVER (PARTITION BY statement_month) AS share FROM matrix
