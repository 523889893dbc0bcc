-- The account and due date in every regular statement name.
WITH names AS (
    SELECT source_file FROM dw_transactions UNION SELECT source_file FROM statement_lines
)
SELECT source_file, split_part(source_file, '_', 3)[:10] AS account,
       try_cast(split_part(source_file, '_', 2) AS DATE) AS due_date,
       date_trunc('month', due_date)::DATE AS due_month
FROM names
WHERE regexp_full_match(source_file, 'Fatura_\d{4}-\d\d-\d\d_\d{10}\.csv') AND year(due_date) > 0
